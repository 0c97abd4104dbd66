"""Sequence files against the tokenizer library: exact round trip, order, masks and direct access."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickmart.llm.sequence_files import SequenceFile, read_documents, write_sequences


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_rows():
    """Odd texts: contractions, digits, special strings, scripts without spaces, and one very long text."""
    texts = ["It's 2 o'clock, don't!", None, "", "  \n", "<|endoftext|>", "a<|startoftext|>b c", "ＡＢ é é ß İ",
             "第三章 の 話", "tab\tand no-break space", "\x00\x1f odd", "🙂🙂 x", "word " * 9_000, "CAPS and 'Ll"]
    rows = [(3 * k % 101, texts[k % len(texts)], k) for k in range(60)]
    return [*rows, (None, "without key", 1), (7, "same key", 2), (7, "same key", 2)]


def test_round_trip_equals_library(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(5)
    files = write_sequences(docs, tokenizer_file, length=32)
    found = sorted(read_documents(files).collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in found]
    assert keys == sorted(keys, key=lambda key: -1 if key is None else key)
    starts = np.cumsum([0, *(len(r.ids) // 4 for r in found)])
    assert [r.start for r in found] == starts[:-1].tolist()
    ids = lambda text: [*library.encode(text or "", add_special_tokens=False).ids, 1]
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(
        (str(key), ids(text)) for key, text, _ in rows)


def test_sequences_are_views_of_equal_length(spark, tokenizer_file):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, other long")
    files = write_sequences(docs, tokenizer_file, length=32).orderBy("part").collect()
    assert sum(f.documents for f in files) == docs.count()
    for row in files:
        held = SequenceFile(row.file)
        before = pa.total_allocated_bytes()
        sequences = [held[k] for k in range(len(held))]
        assert pa.total_allocated_bytes() == before
        assert {len(s["ids"]) for s in sequences} == {32}
        used = np.concatenate([s["used"].to_numpy(zero_copy_only=False) for s in sequences])
        assert used.sum() == row.tokens and used[: row.tokens].all()
        assert sum(s["last"].true_count for s in sequences) == row.documents
        with pytest.raises(IndexError):
            held[len(held)]


def test_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = write_sequences(docs, tokenizer_file)
    assert files.collect() == [] and read_documents(files).collect() == []
