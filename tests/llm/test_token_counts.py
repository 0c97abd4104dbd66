"""Token counts against the tokenizer library itself."""

import os

import pytest
from tokenizers import Tokenizer

from clickmart.llm.token_counts import count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_librarys(spark):
    # Made-up texts: repeated words, odd white space, special strings, other scripts and one very long text.
    texts = ["the cat sat on the mat", "the  cat\n\n\tsat ", " ", "", None, "don't 12345 3.14 <|endoftext|> x<|endoftext|>",
             "Žluťoučký kůň 猫が座る 🐈‍⬛ é", "a" * 5_000, "word " * 20_000, "the cat sat on the mat"]
    frame = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, n_tokens string")
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    want = {k: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for k, text in enumerate(texts)}
    found = count_tokens(frame, FILE).collect()
    assert {row.doc_id: row.n_tokens for row in found} == want
    assert {row.doc_id: row.n_bytes for row in found} == {k: len((text or "").encode()) for k, text in enumerate(texts)}
    assert {row.doc_id for row in found if row.over_limit} == {k for k, n in want.items() if n > 2048}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_text(spark, rows):
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), FILE).collect()
    assert [(row.doc_id, row.n_tokens) for row in found] == [(k, 0) for k, _ in rows]
