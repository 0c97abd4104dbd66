"""Removal of passages that already occur in earlier documents.

Every word position starts a suffix. The suffixes are leaves of a tree that is
cut at the depth of one window, where a node stands for all suffixes that
start with the same words; its name is the digest of these words. A node with
leaves in several documents is a repeat.

The tree is built in parts. A suffix belongs to the part of its anchor, the
four consecutive words of its window whose digest is least. Equal windows have
equal anchors, and neighbouring suffixes mostly share theirs, so a passage
stays together in a few stretches, and each stretch that repeats is one row.
Nodes that are crowded within single tasks, such as licence lines, are known
beforehand; for them each task sends its least document only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.common import gram_codes, text_groups, word_codes

# Suffixes whose part of the tree one task holds (24 bytes each).
PART_SUFFIXES = 4_000_000
ANCHORS = 4_096
ANCHOR_WORDS = 4
# A node is crowded from so many suffixes in 4 MB of text; so many are kept.
CROWDED = 4
CROWDED_NODES = 500_000


def suffixes(keys: pd.Series, texts: pd.Series, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Node, document and anchor of all suffixes that fill a window."""
    keys, done = keys.to_numpy(np.int64), 0
    for group in text_groups(texts):
        codes, starts = word_codes(group)
        nodes = gram_codes(codes, window)
        owner = np.repeat(np.arange(len(group)), np.diff(starts))
        whole = owner[: len(nodes)] == owner[window - 1 :]
        length = min(ANCHOR_WORDS, window)
        grams = gram_codes(codes, length)
        anchors = grams[: len(nodes)].copy()
        for k in range(1, window - length + 1):
            np.minimum(anchors, grams[k : k + len(nodes)], out=anchors)
        yield nodes[whole], keys[done + owner[: len(nodes)][whole]], anchors[whole]
        done += len(group)


def least_by_node(nodes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes, sorted, with the least document of each."""
    order = np.lexsort((docs, nodes))
    nodes, docs = nodes[order], docs[order]
    first = np.append(True, nodes[1:] != nodes[:-1])[: len(nodes)]
    return nodes[first], docs[first]


def survey(texts: DataFrame, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes by anchor (in ``ANCHORS`` buckets), and the crowded nodes, sorted."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ANCHORS, np.int64)
        for batch in batches:
            for nodes, _, anchors in suffixes(batch["key"], batch["text"], window):
                total += np.bincount((anchors % np.uint64(ANCHORS)).astype(np.int64), minlength=ANCHORS)
                names, counts = np.unique(nodes, return_counts=True)
                crowded = counts >= CROWDED
                yield pd.DataFrame({"node": True, "code": names[crowded].astype(np.int64), "n": counts[crowded]})
        yield pd.DataFrame({"node": False, "code": np.flatnonzero(total), "n": total[total > 0]})

    found = texts.mapInPandas(count, "node boolean, code long, n long").groupBy("node", "code").agg(F.sum("n").alias("n"))
    sizes = np.zeros(ANCHORS, np.int64)
    seen = found.orderBy("node", F.desc("n"), "code").limit(ANCHORS + CROWDED_NODES).toPandas()
    buckets = seen[~seen["node"]]
    sizes[buckets["code"].to_numpy(np.int64)] = buckets["n"]
    crowded = np.sort(seen.loc[seen["node"], "code"].to_numpy(np.int64).astype(np.uint64))
    return sizes, crowded


def tree_parts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First part and number of parts of each anchor bucket; small buckets share a part."""
    first, count = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    part, held = 0, 0
    for k, size in enumerate(sizes.tolist()):
        if size > PART_SUFFIXES:
            count[k] = -(-size // PART_SUFFIXES)
            part, first[k], held = part + int(count[k]) + 1, part + 1, PART_SUFFIXES
        else:
            if held + size > PART_SUFFIXES:
                part, held = part + 1, 0
            first[k], held = part, held + size
    return first, count


def repeated_nodes(texts: DataFrame, window: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Nodes repeated from earlier documents: a (key, nodes) row per stretch, and the crowded nodes.

    Crowded nodes come as two arrays, their names and least documents; the
    rows leave them out.
    """
    sizes, crowded = survey(texts, window)
    first, count = tree_parts(sizes)
    shared = texts.sparkSession.sparkContext.broadcast((first, count, crowded))

    def is_crowded(nodes: np.ndarray, names: np.ndarray) -> np.ndarray:
        return np.append(names, 0)[np.searchsorted(names, nodes)] == nodes if len(names) else np.zeros(len(nodes), bool)

    def least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = shared.value[2]
        for batch in batches:
            for nodes, docs, _ in suffixes(batch["key"], batch["text"], window):
                known = is_crowded(nodes, names)
                found, doc = least_by_node(nodes[known], docs[known])
                yield pd.DataFrame({"node": found.astype(np.int64), "doc": doc})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, count, names = shared.value
        for batch in batches:
            for nodes, docs, anchors in suffixes(batch["key"], batch["text"], window):
                rare = np.flatnonzero(~is_crowded(nodes, names))
                nodes, docs, anchors = nodes[rare], docs[rare], anchors[rare]
                bucket = (anchors % np.uint64(ANCHORS)).astype(np.int64)
                # A bucket too large for one part is split by node, however common an anchor is.
                part = first[bucket] + (nodes % count[bucket].astype(np.uint64)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                part, nodes, docs, place = part[order], nodes[order], docs[order], rare[order]
                begins = np.append(True, (np.diff(part) != 0) | (np.diff(docs) != 0) | (np.diff(place) != 1))[: len(part)]
                cuts = np.flatnonzero(np.diff(part, prepend=-1))
                rows = []
                for a, b in zip(cuts, [*cuts[1:], len(part)], strict=True):
                    stretches = np.flatnonzero(begins[a:b])
                    lengths = np.diff(np.append(stretches, b - a))
                    # Stretches stay in document order, so documents are run lengths of them.
                    own = docs[a:b][stretches]
                    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                    rows.append((int(part[a]), nodes[a:b].tobytes(), lengths.astype(np.int32).tobytes(),
                                 own[starts].tobytes(), np.diff(np.append(starts, len(own))).astype(np.int32).tobytes()))
                yield pd.DataFrame(rows, columns=["part", "nodes", "lengths", "docs", "stretches"])

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        nodes = np.frombuffer(b"".join(frame["nodes"]), np.uint64)
        lengths = np.frombuffer(b"".join(frame["lengths"]), np.int32)
        owners = np.repeat(np.frombuffer(b"".join(frame["docs"]), np.int64),
                           np.frombuffer(b"".join(frame["stretches"]), np.int32))
        docs = np.repeat(owners, lengths)
        order = np.argsort(nodes, kind="stable")
        ordered = nodes[order]
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        earliest = np.minimum.reduceat(docs[order], starts)
        late = np.empty(len(nodes), bool)
        late[order] = docs[order] > np.repeat(earliest, np.diff(np.append(starts, len(nodes))))
        # One row for each stretch with repeats.
        stretch = np.repeat(np.arange(len(lengths)), lengths)[late]
        cuts = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1])[: len(stretch)])
        data, ends = nodes[late].tobytes(), np.append(cuts[1:], len(stretch))
        return pd.DataFrame({"key": owners[stretch[cuts]], "nodes": [
            data[a:b] for a, b in zip((8 * cuts).tolist(), (8 * ends).tolist(), strict=False)]})

    known = (texts.mapInPandas(least, "node long, doc long").groupBy("node").agg(F.min("doc").alias("doc")).toPandas()
             if len(crowded) else pd.DataFrame({"node": [], "doc": []}))
    names = known["node"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(names)
    rows = (texts.mapInPandas(split, "part long, nodes binary, lengths binary, docs binary, stretches binary")
            .groupBy("part").applyInPandas(build, "key long, nodes binary"))
    return rows, names[order], known["doc"].to_numpy(np.int64)[order]


def remove_repeats(docs: DataFrame, window: int = 13, key: str = "doc_id") -> DataFrame:
    """Each document's key, words, removed words and remaining text.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller key. The kept words are joined by single spaces.
    Keys are whole numbers. Documents without a key keep all words and take
    none from others. Null and empty texts have no words. Rows that repeat a
    key don't count as earlier than each other. Other columns are ignored.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), "text")
    rows, names, least = repeated_nodes(texts.filter("key IS NOT NULL AND text IS NOT NULL"), window)
    shared = docs.sparkSession.sparkContext.broadcast((names, least))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, least = shared.value
        for batch in batches:
            result = []
            for key, text, own in zip(batch["key"], batch["text"], batch["nodes"], strict=True):
                words = (text or "").encode("utf-8", "replace").split()
                gone = np.zeros(len(words), bool)
                if len(words) >= window and not pd.isna(key):
                    nodes = gram_codes(word_codes([text.encode("utf-8", "replace")])[0], window)
                    repeated = np.zeros(len(nodes), bool)
                    if own is not None and len(own):
                        repeated |= np.isin(nodes, np.frombuffer(b"".join(own), np.uint64))
                    if len(names):
                        at = np.minimum(np.searchsorted(names, nodes), len(names) - 1)
                        repeated |= (names[at] == nodes) & (least[at] < key)
                    for k in range(window):
                        gone[k : k + len(nodes)] |= repeated
                kept = [word for word, out in zip(words, gone.tolist(), strict=True) if not out] if gone.any() else words
                result.append((key, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            frame = pd.DataFrame(result, columns=["key", "n_words", "n_removed", "kept"])
            yield frame.astype({"key": "Int64"})

    repeats = rows.groupBy("key").agg(F.collect_list("nodes").alias("nodes"))
    return (texts.join(repeats, "key", "left").mapInPandas(keep, "key long, n_words long, n_removed long, kept string")
            .withColumnRenamed("key", key))
