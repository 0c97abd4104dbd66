"""The filter audit against a plain run of every order, with rows in unfavourable files."""

import os
import random
import tempfile
from itertools import permutations

import pytest

from clickmart.llm.filter_audit import count_failures, order_report

LABELS = {0: (1, 0), 3: (0, 1), 5: (1, 1), 8: (1, None), 11: (0, 1)}


def made_up_rows():
    """Copies whose least id comes last, repeated ids, and rows without id, text or source."""
    rng = random.Random(5)
    long = " ".join(f"w{rng.randrange(900)}" for _ in range(80))
    texts = [long, "few words", "same " * 60, long.upper(), f"{long} #", None, "", f"{long} more"]
    rows = [(k, texts[rng.randrange(len(texts))], rng.choice(["a", "b", None])) for k in range(40, 0, -1)]
    return [*rows, (0, long, "a"), (7, rows[-7][1], "b"), (None, long, "a"), (None, long, "b")]


def expected(rows):
    def fails(key, text):
        text = text or ""
        words = text.split()
        capitals = sum("A" <= c <= "Z" for c in text)
        copy = key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in rows)
        return {name for name, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text),
            any(c in "#$%&*|" for c in text), copy), strict=True) if failed}

    found = {}
    judged = [(part or "", fails(key, text), *(LABELS.get(key, (0, 0)))) for key, text, part in rows]
    for part in {row[0] for row in judged}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [row for row in judged if row[0] == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shapley[name] += len(gone)
                failing = sum(name in row[1] for row in everyone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(row[1] == {name} for row in everyone),
                    sum(row[2] == 1 for row in gone), sum(row[3] == 1 for row in gone), name]
        for (owner, _, _), values in found.items():
            if owner == part:
                values[-1] = shapley[values[-1]]
    return {key: tuple(values) for key, values in found.items()}


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, *v) for k, v in LABELS.items()] + [(3, 0, 0)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("files", [1, 5])
def test_audit_equals_running_every_order(spark, labels, files):
    rows, folder = made_up_rows(), tempfile.mkdtemp(prefix="audit-")
    for k in range(files):
        part = spark.createDataFrame(rows[k::files], "doc_id long, text string, source string").coalesce(1)
        part.selectExpr("*", "1 AS failed", "'x' AS digest").write.mode("append").parquet(f"{folder}/docs.parquet")
    report = order_report(count_failures(spark, f"{folder}/docs.parquet", labels, batches=files)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in report} == expected(rows)


def test_single_file_and_empty_table(spark, labels):
    folder = tempfile.mkdtemp(prefix="audit-")
    frame = spark.createDataFrame(made_up_rows(), "doc_id long, text string, source string").toPandas()
    frame.astype({"doc_id": "Int64"}).to_parquet(os.path.join(folder, "docs.parquet"))
    assert order_report(count_failures(spark, f"{folder}/docs.parquet", labels)).count() == 3 * 600
    frame.astype({"doc_id": "Int64"})[:0].to_parquet(os.path.join(folder, "none.parquet"))
    assert order_report(count_failures(spark, f"{folder}/none.parquet", labels)).collect() == []
