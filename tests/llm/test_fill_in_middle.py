"""Fill-in-the-middle against a plain tokenizer, and the exact way back."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from clickmart.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts():
    """Texts with passages in common, odd white space, marks, many bytes per character, and very long words."""
    rng = random.Random(2)
    words = ["a", "bé", "第三", "🙂x", "word", " ", "<", "<P", ">", "long" * 50]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", "\n", " \t ", "\r\n"]) for _ in range(n))
    shared = prose(3_000)
    texts = [prose(rng.randrange(200)) for _ in range(150)] + [prose(40) + shared + prose(40) for _ in range(40)]
    return [*texts, *texts[:9], None, "", " ", "\n\t", "x", " x", "x ", "has <S> inside", "y" * 200_000, " " * 70_000 + "z"]


def expected(key, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    if key is None:
        return len(tokens), "plain", None, None, text
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    one, two, three, four = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    low, high = sorted((one % (len(tokens) + 1), two % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or three % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if four % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_way_back(spark):
    rows = [(k, text, "odd") for k, text in enumerate(made_up_texts())] + [(None, "no key", "odd"), (1, "same key", "odd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    moved = fim.fill_in_middle(docs).withColumn("text", fim.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(tuple(r) for r in moved if r.doc_id is not None) == sorted(
        (key, *expected(key, text), text or "") for key, text, _ in rows if key is not None)
    assert [tuple(r)[1:] for r in moved if r.doc_id is None] == [(2, "plain", None, None, "no key", "no key")]
    assert {"plain", "spm", "psm"} == {r.form for r in moved}


def test_shared_passages_give_shared_chunks():
    texts = [text.encode() for text in made_up_texts()[150:190]]
    chunks = [{text[a:b] for a, b in zip(ends, ends[1:], strict=False)} for text in texts
              for ends in [fim.chunk_ends(text).tolist()]]
    assert len(set.intersection(*chunks)) >= 10


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(docs).collect() == []
