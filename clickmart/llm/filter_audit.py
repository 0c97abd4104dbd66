"""How text filters interact: what each one removes in every possible order.

Files of documents arrive in micro-batches. A document fails the copy filter if
an earlier id has the same text, in whatever order the files come. So a table
keyed by text holds the least id seen so far. Every arriving row first counts
as a copy; the rows of a text's least id are then moved to the originals, and
moved back as soon as a smaller id arrives. What remains is one small table of
documents by part and failed filters, from which all orders follow.

Each batch writes folders of its own, so a batch that runs again after a
failure replaces them and counts nothing twice.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.common import WORD_PATTERN
from clickmart.session import new_run_dir

FILTERS = "ABCDE"
COPY = 16  # the last filter's bit; the text filters have 1, 2, 4 and 8
KINDS = ("part", "failed", "good", "toxic")


def failed_text_filters(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``failed``, a bit for each filter that the text fails.

    A: under 50 words; B: less than 65 % of the words are distinct; C: more than
    5 % of the characters are A to Z; D: a character of ``#$%&*|`` occurs.
    """
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))
    others = [name for name in docs.columns if name != "text"]
    counted = docs.withColumn("words", words).select(
        *others, F.size("words").alias("words"), F.size(F.array_distinct("words")).alias("distinct"),
        F.length("text").alias("length"), F.length(F.regexp_replace("text", "[A-Z]+", "")).alias("uncapped"),
        F.col("text").rlike(r"[#$%&*|]").alias("marked"))
    fails = [
        F.col("words") < 50,
        100 * F.col("distinct").cast("long") < 65 * F.col("words").cast("long"),
        100 * (F.col("length") - F.col("uncapped")).cast("long") > 5 * F.col("length").cast("long"),
        F.col("marked"),
    ]
    bits = [F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)]
    return counted.select(*others, reduce(Column.__add__, bits).alias("failed"))


def count_batch(docs: DataFrame, labels: DataFrame, folder: str, batch: int) -> None:
    """Add one micro-batch to the counters and to the table of least ids below ``folder``.

    ``docs`` has id, part and text; ``labels`` has one row of id, good and toxic per id.
    """
    spark = docs.sparkSession
    texts = docs.select("id", "part", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows_at = f"{folder}/rows/batch={batch}"
    failed_text_filters(texts.withColumn("digest", F.unhex(F.sha2("text", 256)))).join(labels, "id", "left").fillna(
        0, ["good", "toxic"]).write.mode("overwrite").parquet(rows_at)
    rows = spark.read.parquet(rows_at)

    # Rows of each text's least id, now and before; ids without a number stay out.
    fresh = rows.filter("id IS NOT NULL").groupBy("digest", "id", *KINDS).agg(F.count("*").alias("n"))
    known = fresh.withColumn("old", F.lit(False))
    for earlier in range(batch):
        known = known.unionByName(spark.read.parquet(f"{folder}/least/batch={earlier}").withColumn("old", F.lit(True)))
    least = known.groupBy("digest").agg(F.min("id").alias("id"), F.min(F.when(F.col("old"), F.col("id"))).alias("former"))
    first = known.filter("NOT old").join(least.select("digest", "id"), ["digest", "id"]).drop("old")
    first.write.mode("overwrite").parquet(f"{folder}/least/batch={batch}")
    overtaken = known.filter("old").join(
        least.filter("id < former").select("digest", F.col("former").alias("id")), ["digest", "id"])

    def moved(found: DataFrame, sign: int) -> DataFrame:
        """Counts that turn copies into originals, or back."""
        both = F.array(F.struct(F.col("failed"), (sign * F.col("n")).alias("n")),
                       F.struct((F.col("failed") + COPY).alias("failed"), (-sign * F.col("n")).alias("n")))
        return found.select("part", "good", "toxic", F.inline(both)).select(*KINDS, "n")

    arrived = rows.select("part", (F.col("failed") + F.when(F.col("id").isNotNull(), COPY).otherwise(0)).alias("failed"),
                          "good", "toxic", F.lit(1).cast("long").alias("n"))
    changes = arrived.union(moved(spark.read.parquet(f"{folder}/least/batch={batch}"), 1)).union(moved(overtaken, -1))
    changes.groupBy(*KINDS).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/counters/batch={batch}")


def count_failures(spark: SparkSession, path: str, labels: DataFrame, key: str = "doc_id", part: str = "source",
                   batches: int = 4) -> DataFrame:
    """Documents by part, failed filters and labels: (part, failed, good, toxic, n).

    Reads all files of ``path`` as a stream, in about ``batches`` micro-batches.
    A null text is empty, a null part is the empty string. Rows that repeat an
    id don't count as copies of each other; rows without an id are neither
    copies nor make others copies. ``labels`` has the key, quality and toxic;
    an id's highest labels count, and missing ones are 0.
    """
    found = spark.read.parquet(path)
    folder = new_run_dir(spark, "filter-audit")
    marks = labels.groupBy(F.col(key).alias("id")).agg(
        F.max(F.col("quality").cast("int")).alias("good"), F.max(F.col("toxic").cast("int")).alias("toxic"))
    files = found.inputFiles()
    reader = spark.readStream.schema(found.schema).option("maxFilesPerTrigger", max(1, -(-len(files) // batches)))
    above, name = posixpath.split(path.rstrip("/"))
    alone = [posixpath.basename(file) for file in files] == [name]  # a stream reads folders only
    stream = reader.option("pathGlobFilter", name).parquet(above) if alone else reader.parquet(path)
    docs = stream.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    query = (docs.writeStream.foreachBatch(lambda batch, number: count_batch(batch, marks, folder, number))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    schema = "part string, failed int, good int, toxic int, n long"
    counters = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/counters")
    return counters.groupBy(*KINDS).agg(F.sum("n").alias("n")).filter("n != 0")


def order_report(counters: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, per part.

    ``counters`` has part, failed (a bit per filter), good, toxic and n. One
    row per part, filter_order and step, in document counts: kept, removed,
    redundant (failing, but removed by an earlier step), unique_fails (failing
    no other filter), good_lost and toxic_lost (labelled so and removed here),
    and shapley, the filter's removals summed over all orders.
    """
    size = len(filters)
    subsets = range(1 << size)
    n, failed = F.col("n"), F.col("failed")

    def total(rows: Column, value: Column = n) -> Column:
        return F.coalesce(F.sum(F.when(rows, value)), F.lit(0)).cast("long")

    # What passes each set of filters, so that a step is a difference of two sets.
    passing = [failed.bitwiseAND(s) == 0 for s in subsets]
    share = [factorial(size) // k if k else 0 for k in range(size + 1)]
    turns = F.element_at(F.array(*map(F.lit, share)), (F.bit_count(failed) + 1).cast("int"))
    has = [failed.bitwiseAND(1 << k) != 0 for k in range(size)]
    parts = counters.groupBy("part").agg(
        F.array(*[total(p) for p in passing]).alias("alive"),
        F.array(*[total(p & (F.col("good") == 1)) for p in passing]).alias("good"),
        F.array(*[total(p & (F.col("toxic") == 1)) for p in passing]).alias("toxic"),
        F.array(*[total(h) for h in has]).alias("fails"),
        F.array(*[total(failed == 1 << k) for k in range(size)]).alias("only"),
        F.array(*[total(h, n * turns) for h in has]).alias("shapley"))

    steps = []
    for order in permutations(range(size)):
        done = 0
        for step, k in enumerate(order, 1):
            steps.append({"filter_order": "".join(filters[f] for f in order), "step": step, "filter": k,
                          "before": done, "after": done | 1 << k})
            done |= 1 << k
    schema = "array<struct<filter_order string, step int, filter int, before int, after int>>"
    table = F.from_json(F.lit(json.dumps(steps)), schema)

    def lost(name: str) -> Column:
        return F.col(name)[F.col("before")] - F.col(name)[F.col("after")]

    return parts.select("*", F.inline(table)).select(
        "part", "filter_order", "step", F.col("alive")[F.col("after")].alias("kept"), lost("alive").alias("removed"),
        (F.col("fails")[F.col("filter")] - lost("alive")).alias("redundant"), F.col("only")[F.col("filter")].alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), F.col("shapley")[F.col("filter")].alias("shapley"))
