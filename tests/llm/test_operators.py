"""Document operators against brute force, on small made-up texts with odd rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmart.llm import (
    decontamination,
    mixing,
    neighbours,
    personal_data,
    repeated_passages,
    revisits,
    sharding,
    shingle_join,
    toxicity,
)

WORDS = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "e", "ong", "ir", "ust")]


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, a shared passage, and null and empty texts."""
    rng = random.Random(3)
    prose = lambda n: [rng.choice(WORDS) for _ in range(n)]
    passage = " ".join(prose(20))
    rows = [" ".join(prose(rng.randint(1, 150))) for _ in range(60)]
    for k in range(20):
        words = rows[k].split()
        words[rng.randrange(len(words))] = "changed"
        rows += [" ".join(words), rows[k]] if k % 2 else [f"{rows[k]} {passage}"]
    return [*rows, None, "", " \n", "one two"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, f"s{k % 4}" if k % 9 else None, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("doc_id < 0")


def shingles(text, length):
    words = (text or "").lower().split()
    return {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()


@pytest.mark.parametrize(("length", "threshold"), [(3, 90), (5, 80)])
def test_join_finds_all_components(docs, texts, length, threshold):
    sets = [shingles(text, length) for text in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= threshold * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = shingle_join.join_similar(docs, length, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        k: (len(sets[k]), root[k]) for k in range(len(sets))}


def test_documents_are_linked_through_one_without_key(spark):
    words = [f"w{k}" for k in range(20)]
    middle = ["x", "y", *words[2:]]
    rows = [(1, " ".join(words)), (None, " ".join(middle)), (None, "apart"), (2, " ".join([*middle[:-2], "u", "v"]))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.join_similar(frame, 1, 80).filter("doc_id IS NOT NULL").collect()}
    assert found == {1: 1, 2: 1}


def test_different_texts_under_one_key_stay(spark):
    prose = [" ".join(f"{name}{k}" for k in range(40)) for name in ("red", "blue", "green")]
    rows = [(1, prose[0]), (2, prose[1]), (2, f"{prose[0]} more"), (2, prose[2]), (2, prose[2]), (3, prose[1]), (4, None), (4, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = shingle_join.without_near_copies(frame).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, prose[0]), (2, prose[1]), (2, prose[2]), (4, None)], key=str)


@pytest.mark.parametrize("part_suffixes", [repeated_passages.PART_SUFFIXES, 50])
def test_repeated_passages_match_brute_force(docs, texts, monkeypatch, part_suffixes):
    monkeypatch.setattr(repeated_passages, "PART_SUFFIXES", part_suffixes)
    first = {}
    for k, text in enumerate(texts):
        words = (text or "").split()
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), k)
    want = {}
    for k, text in enumerate(texts):
        words = (text or "").split()
        gone = {at + j for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < k for j in range(13)}
        want[k] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    found = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == want


def test_mix_meets_capped_targets(docs, texts):
    rows = mixing.taken_words(docs, weights=[3, 1, 2], share=1.5, max_epochs=2).toPandas()
    assert len(rows) == len(texts)
    assert (rows["taken"] <= 2 * rows["size"]).all()
    targets = rows.drop_duplicates("source_size")
    assert targets["target"].sum() == pytest.approx(1.5 * rows["size"].sum())
    assert rows["taken"].sum() == pytest.approx(1.5 * rows["size"].sum(), abs=5)
    assert (targets["target"] <= 2 * targets["source_size"] + 1e-6).all()


def test_appended_shard_takes_rows_only_into_itself(docs, texts):
    rows = sharding.shard_documents(docs, 8).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) <= {8}
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_jump_hash_follows_its_definition():
    def one(key, shards):
        at, ahead = -1, 0
        while ahead < shards:
            at = ahead
            key = (key * 2862933555777941757 + 1) % 2**64
            ahead = int((at + 1) * (2**31 / ((key >> 33) + 1)))
        return at

    keys = np.arange(500, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    assert sharding.jump_hash(keys, 11).tolist() == [one(int(key), 11) for key in keys]


def test_strict_spans_match_plain_patterns(spark):
    # Made-up addresses and numbers.
    rows = ["a@b.c_d@e.f x@y@z.com", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "4111 1111 1111 1111, 4111-1111-1111-1112",
            "+1 (017) 555-7713. +12", "é 10.0.0.1é", "", None, "9 " * 30_000]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits[:20]))) % 10 == 0
        return {"email": True, "ip": all(int(p or 0) < 256 for p in match.split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    want = [sorted((m.start(), rank, m.end()) for rank, kind in enumerate(plain)
                   for m in re.finditer(plain[kind], text or "") if valid(kind, m[0])) for text in rows]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = personal_data.find_personal_data(frame, personal_data.SpanJudge([], [], 2.0)).orderBy("doc_id").collect()
    assert [[tuple(span) for span in row.strict] for row in found] == want


def test_loosely_written_personal_data_is_added(spark):
    # Made-up addresses and numbers; the last rows are look-alikes.
    rows = {
        "write to anna.lee (at) host dot com today": "email:9:35",
        "reach me on 017-555-7713 now": "phone:12:24",
        "paid by 4111_1111_1111_1111 then": "card:8:27",
        "or by 4111.1111.1111.1111 then": "card:6:25",
        "the host 10[.]0[.]0[.]1 is up": "ip:9:23",
        "paid by 4111_1111_1111_1112 then": "",
        "we met (at) 10.30 or so": "",
        "key 91015a3697474879429dd": "",
        "from 1990-1995 on": "",
    }
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = personal_data.find_personal_data(frame, personal_data.fit_judge(frame))
    spans = found.select("text", "strict", personal_data.span_list(F.col("spans")).alias("spans")).collect()
    assert {row.text: row.spans for row in spans} == rows
    assert not any(row.strict for row in spans)


def test_reordered_benchmark_item_is_found(spark, docs, empty):
    item = [f"item{k}" for k in range(30)]
    leak = " ".join(["start", *item[15:], "middle", *item[:15], "end"])
    marked = docs.select("doc_id", "text").union(spark.createDataFrame([(999, leak)], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    rows = decontamination.leaked_items(marked, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.tiles, r.covered) for r in rows] == [(999, 7, 2, 30)]
    assert decontamination.without_leaks(marked, benchmark).count() == docs.count()
    assert decontamination.leaked_items(empty, benchmark).count() == 0
    assert decontamination.leaked_items(marked, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_match_whole_texts(spark):
    texts = [(1, "Too short!"), (2, "this is too short"), (3, "too"), (4, "-"), (5, None)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(8, "too short"), (9, "Too, short?"), (10, "..."), (11, "")], "item_id long, text string")
    found = decontamination.leaked_items(frame, benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 8, 1, 2, 1.0), (1, 9, 1, 2, 1.0)]
    assert {r.doc_id for r in decontamination.without_leaks(frame, benchmark).collect()} == {2, 3, 4, 5}


def test_toxic_texts_are_told_apart(spark):
    # Made-up texts; two words stand for insults.
    rng = random.Random(5)
    rows = []
    for k in range(600):
        words = [rng.choice(WORDS) for _ in range(30)]
        if k % 5 == 0:
            words[3], words[9], words[20] = "zorg", "vexil", "zorg"
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.select("doc_id", "text"), frame.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = frame.filter("doc_id >= 400").select("toxic", (model.score(F.col("text")) >= 0.7).cast("int").alias("guess"))
    assert scored.filter("toxic <> guess").count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://A.example/x/", "2026-01-01 00:00:00", "response", "t1"),
        (2, "https://www.a.example/x", "2026-01-05 00:00:00", "revisit", "t1"),
        (3, "http://a.example/x", "2026-01-06 00:00:00", "response", "t2"),
        (4, "http://a.example/x#top", "2026-01-06 01:00:00", "revisit", "t1"),
        (5, "http://a.example/x", "2025-12-31 00:00:00", "revisit", "t1"),
        (6, None, "2026-01-07 00:00:00", "revisit", "t1"),
    ]
    frame = spark.createDataFrame(rows, "record_id long, url string, at string, kind string, etag string").selectExpr(
        "record_id", "url", "cast(at AS timestamp) captured_at", "kind", "etag", "cast(null AS string) last_modified",
        "map('content-length', string(record_id), 'date', at) headers")
    found = {r.record_id: (r.outcome, r.response_id) for r in revisits.resolve_revisits(frame).collect()}
    assert found == {2: ("resolved", 1), 4: ("changed", None), 5: ("missing", None), 6: ("missing", None)}
    repeated = revisits.resolve_revisits(frame.union(frame)).collect()
    assert sorted((r.record_id, r.outcome, r.response_id) for r in repeated) == sorted((k, *v) for k, v in found.items())
    assert revisits.resolve_revisits(frame.limit(0)).count() == 0
    headers = revisits.resolve_revisits(frame).filter("record_id = 2").first().headers
    assert headers == {"content-length": "1", "date": "2026-01-05 00:00:00"}


def test_neighbours_reach_brute_force_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((800, 16))
    vectors[100:140] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.filter("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = vectors @ vectors[query]
        best = [k for k in np.lexsort((np.arange(800), -np.round(score, 9))) if k != query][:10]
        hits += len(set(best) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 40
    assert hits >= 0.9 * 400


def test_equal_scores_go_to_smaller_keys(spark):
    rows = [(k, [1.0, *(float(k == place) for place in range(40))]) for k in range(40)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    query = spark.createDataFrame([(99, [1.0] + [0.0] * 40)], frame.schema)
    found = neighbours.nearest_neighbours(frame, query, k=5, rounds=1).orderBy("rank").collect()
    assert [row.vec_id for row in found] == [0, 1, 2, 3, 4]


def test_crowded_node_keeps_its_own_links(spark):
    rows = [(0, 0, k, 0.5) for k in range(900, 904)] + [(0, k, 0, k / 1000) for k in range(1, 200)]
    graph = spark.createDataFrame(rows, "shard long, node int, near int, score float")
    links = neighbours.links_to_walk(graph, 4).filter("node = 0").first().near
    assert set(links) == {*range(900, 904), *range(192, 200)}


def test_empty_tables_give_empty_results(empty):
    assert shingle_join.join_similar(empty).count() == 0
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert sharding.shard_documents(empty, 4).count() == 0
    assert mixing.taken_words(empty, [1], 1.5, 2).count() == 0
    assert personal_data.fit_judge(empty).trees == []
