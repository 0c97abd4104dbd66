"""The corpus pipeline from end to end, on small made-up tables."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from clickmart.llm.sharding import shard_of

WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "e", "ong", "ir", "ust", "olm")]


def save(spark, folder, docs, labels, benchmark):
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, digest string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_removes_what_it_should(spark, tmp_path):
    # Made-up texts; two words stand for insults.
    rng = random.Random(11)
    prose = lambda: [rng.choice(WORDS) for _ in range(60)]
    rows, toxic = [], set()
    for k in range(600):
        words = prose()
        if k % 5 == 0:
            words[3], words[9], words[20] = "zorg", "vexil", "zorg"
            toxic.add(k)
        rows.append([k, " ".join(words)])
    item = prose()[:30]
    # Two copies, a text with a benchmark item, and texts without words.
    rows += [[601, rows[1][1]], [602, f"{rows[2][1]} more"], [603, " ".join([*prose(), *item])], [604, ""], [605, None]]
    docs = [(k, text, "en", "web", "x") for k, text in rows]
    labels = [(k, 1, int(k in toxic)) for k in range(600)]
    save(spark, tmp_path, docs, labels, [(1, " ".join(item))])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "text", "lang", "source", "digest", "shard"} <= set(result.columns)
    counts = {r.doc_id: r["count"] for r in result.groupBy("doc_id").count().collect()}
    assert set(counts) - {604, 605} == set(range(600)) - toxic
    assert set(counts.values()) <= {1, 2}
    assert result.filter(F.col("shard") != shard_of(F.col("doc_id"), corpus_pipeline.SHARDS)).count() == 0


def test_empty_tables(spark, tmp_path):
    save(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
