"""N-gram Jaccard join with signature trees.

Documents are linked if their sets of word shingles have a Jaccard similarity
of at least a threshold. The join is exact and runs in these steps:

1. Documents with equal sets form one class, which is compared once.
2. Linked sets must share one of their first shingles in any fixed order, so
   each class lists that many, with widespread shingles ordered last. Classes
   that list the same shingle meet in the group of that shingle's least class.
3. In each group a signature tree holds, per node, the OR of its members'
   shingle bitmaps and the range of their sizes. A traversal of pairs of nodes
   drops every pair whose largest possible overlap is too small. It runs on
   coarse bitmaps first, and on the texts' own shingles for what is left.
4. The links found are joined into components.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.common import components, free_name, gram_codes, scramble, text_groups, word_codes, written

# Members of a group that one task compares; larger groups are cut into
# blocks, and each pair of blocks is a task of its own.
BLOCK_MEMBERS = 4_000
# Bytes of text that one task takes at a time when small groups are packed.
PACKED_BYTES = 16_000_000
# Widespread shingles whose order is known to all tasks (12 bytes each).
ORDERED_SHINGLES = 500_000
FANOUT = 8
BITMAP_WORDS = 128
# Bitmap words that one step of a traversal reads on each side (8 bytes each).
STEP_WORDS = 500_000


def shingle_sets(texts, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle codes of each text; a shorter text is one shingle."""
    for group in text_groups(texts):
        codes, starts = word_codes(group, fold_case=True)
        grams = gram_codes(codes, length)
        for begin, end in zip(starts, starts[1:], strict=False):
            if end - begin >= length:
                yield np.unique(grams[begin : end - length + 1])
            else:
                yield gram_codes(codes[begin:end], end - begin) if end > begin else codes[:0]


def overlap_needed(total, threshold: int):
    """The smallest overlap of two linked sets whose sizes add up to ``total``."""
    return -(-threshold * total // (100 + threshold))


class SignatureTree:
    """Bitmaps and size ranges of sets, level by level; the last level is the sets."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, spare: np.ndarray, threshold: int):
        """``spare`` counts the shingles of each set that could overlap without a bit of their own."""
        self.threshold = threshold
        self.levels = [(bits, sizes, sizes, spare)]
        while len(self.levels[0][0]) > FANOUT:
            bits, low, high, spare = self.levels[0]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.insert(0, (np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                   np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)))

    def possible(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs of nodes may hold a linked pair of sets."""
        bits, low, high, spare = self.levels[level]
        fit = (100 * high[left] >= self.threshold * low[right]) & (100 * high[right] >= self.threshold * low[left])
        left, right = left[fit], right[fit]
        overlap = np.bitwise_count(bits[left] & bits[right]).sum(1) + np.minimum(spare[left], spare[right])
        fit[fit] = overlap >= overlap_needed(low[left] + low[right], self.threshold)
        return fit

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that no level rules out, in batches of bounded size."""
        most = max(1, STEP_WORDS // self.levels[0][0].shape[1])
        left, right = np.triu_indices(len(self.levels[0][0]))
        waiting = [(0, left, right)]
        while waiting:
            level, left, right = waiting.pop()
            if len(left) > most:
                waiting.append((level, left[most:], right[most:]))
                left, right = left[:most], right[:most]
            fit = self.possible(level, left, right)
            left, right = left[fit], right[fit]
            if level == len(self.levels) - 1:
                yield left[left < right], right[left < right]
            elif len(left):
                step = np.arange(FANOUT)
                below = len(self.levels[level + 1][0])
                left = np.repeat(left * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(step, FANOUT), len(left))
                right = np.repeat(right * FANOUT, FANOUT * FANOUT) + np.tile(step, len(right) * FANOUT)
                keep = (left <= right) & (right < below)
                waiting.append((level + 1, left[keep], right[keep]))


def sketch(codes: np.ndarray) -> np.ndarray:
    """A set's bitmap with at least two bits for each shingle, a power of two in all."""
    width = 1 << max(0, int(len(codes) - 1) // 32).bit_length()
    bits = np.zeros(width * 64, np.uint8)
    bits[(codes >> np.uint64(20)) % np.uint64(width * 64)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def with_partner(sketches: list[np.ndarray], sizes: np.ndarray, threshold: int) -> np.ndarray:
    """Which sets may have a linked partner, by their bitmaps and sizes alone.

    Linked sets have sizes, and so widths, that differ by a factor of two at
    most. Each width is compared with itself and the next, folded in half.
    """
    found = np.zeros(len(sizes), bool)
    widths = np.array([len(bits) for bits in sketches])
    for width in np.unique(widths):
        near = np.flatnonzero((widths == width) | (widths == 2 * width))
        near = near[np.argsort(sizes[near], kind="stable")]
        bits = np.stack([sketches[k] if widths[k] == width else sketches[k][:width] | sketches[k][width:] for k in near])
        tree = SignatureTree(bits, sizes[near], sizes[near] - np.bitwise_count(bits).sum(1).astype(int), threshold)
        for left, right in tree.pairs():
            found[near[left]] = found[near[right]] = True
    return found


def shared_bitmaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, bool]:
    """Bitmaps over the shingles that two or more of the sets hold, and their spare counts.

    The last value tells whether every such shingle has a bit of its own, so
    that common bits are the exact overlap.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    owner, column = owner[shared], rank[column[shared]]
    width = min(BITMAP_WORDS, max(1, -(-(int(rank[-1]) + 1) // 64)))
    column = column % (width * 64)
    bits = np.zeros((len(sets), width), np.uint64)
    np.bitwise_or.at(bits, (owner, column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
    spare = np.bincount(owner, minlength=len(sets)) - np.bitwise_count(bits).sum(1).astype(int)
    return bits, spare, bool(rank[-1] < width * 64)


def link_members(sets: list[np.ndarray], members: np.ndarray, root: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Link the members of one group, given by their places in ``sets``.

    ``root`` holds the component of every set and is kept up to date. Pairs
    that other links already connect aren't looked at again, so the links
    connect the same sets as all pairs at or above the threshold do.
    """
    if (root[members] == root[members[0]]).all():
        return []
    # Neighbours in size and smallest shingle share a subtree.
    members = np.array(sorted(members, key=lambda k: (len(sets[k]), int(sets[k][0]))))
    bits, spare, exact = shared_bitmaps([sets[k] for k in members])
    tree = SignatureTree(bits, np.array([len(sets[k]) for k in members]), spare, threshold)
    links = []
    for left, right in tree.pairs():
        left, right = members[left], members[right]
        while True:
            apart = root[left] != root[right]
            left, right = left[apart], right[apart]
            if not len(left):
                break
            a, b = int(left[0]), int(right[0])
            if exact or 100 * (both := len(np.intersect1d(sets[a], sets[b], assume_unique=True))) >= \
                    threshold * (len(sets[a]) + len(sets[b]) - both):
                links.append((a, b))
                root[root == root[b]] = root[a]
            left, right = left[1:], right[1:]
    return links


def set_classes(docs: DataFrame, length: int, key: str) -> DataFrame:
    """Key, digest of the text, size of the shingle set, its 64-bit class (null for an empty set) and bitmap."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(len(s), class_of(s), sketch(s).tobytes()) for s in shingle_sets(batch["text"], length)]
            yield pd.DataFrame({"key": batch["key"], "digest": batch["digest"], "n_shingles": [n for n, _, _ in sets],
                                "class": pd.array([c for _, c, _ in sets], "Int64"), "bits": [b for _, _, b in sets]})

    kind = dict(docs.dtypes)[key]
    return docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("digest"), "text").mapInPandas(
        measure, f"key {kind}, digest long, n_shingles long, class long, bits binary")


def class_of(codes: np.ndarray) -> int | None:
    return int(scramble(scramble(codes).sum(keepdims=True)).astype(np.int64)[0]) if len(codes) else None


def widespread(docs: DataFrame, length: int) -> np.ndarray:
    """The shingles that most documents hold, most widespread last.

    Each task reports the shingles that some of its documents share. The
    order only decides how many candidates there are, not which links.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], length))
            codes, counts = np.unique(np.concatenate(sets or [np.empty(0, np.uint64)]), return_counts=True)
            common = counts >= 3
            yield pd.DataFrame({"code": codes[common].astype(np.int64), "n": counts[common]})

    found = (docs.select("text").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "code").limit(ORDERED_SHINGLES).select("code").toPandas()["code"])
    return found.to_numpy(np.int64).astype(np.uint64)[::-1]


def first_shingles(docs: DataFrame, length: int, threshold: int) -> DataFrame:
    """(shingle, class) for as many first shingles as a linked set can't avoid."""
    last = widespread(docs, length)
    places = np.argsort(last)
    shared = docs.sparkSession.sparkContext.broadcast((last[places], places.astype(np.int32)))

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, place = shared.value
        for batch in batches:
            shingles, classes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for codes in shingle_sets(batch["text"], length):
                if len(codes):
                    count = len(codes) - -(-threshold * len(codes) // 100) + 1
                    if len(known):
                        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                        rank = np.where(known[at] == codes, place[at] + 1, 0)
                        shingles.append(codes[np.argsort(rank, kind="stable")[:count]])
                    else:
                        shingles.append(codes[:count])
                    classes.append(np.full(count, class_of(codes)))
            yield pd.DataFrame({"shingle": np.concatenate(shingles).astype(np.int64), "class": np.concatenate(classes)})

    return docs.select("text").mapInPandas(select, "shingle long, class long")


def class_links(docs: DataFrame, classes: DataFrame, length: int, threshold: int, key: str) -> DataFrame:
    """Links (a, b) that connect all classes with a similarity at the threshold."""
    # Dealt once by shingle, for both the grouping and the join.
    firsts = first_shingles(docs, length, threshold).repartition("shingle")
    meetings = (firsts.groupBy("shingle").agg(F.min("class").alias("group"), F.max("class").alias("most"))
                .filter("group < most").select("shingle", "group"))
    members = written(firsts.join(meetings, "shingle").select("group", "class").distinct(), "shingle-join-groups")

    # Large groups are cut into pairs of blocks, which are groups of their own.
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    blocks = (members.join(sizes, "group").select("group", "class", own.alias("own"), other.alias("other"))
              .select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "class"))

    def screen(frame: pd.DataFrame) -> pd.DataFrame:
        kept = [rows.loc[with_partner([np.frombuffer(b, np.uint64) for b in rows["bits"]],
                                      rows["n_shingles"].to_numpy(), threshold), ["group", "class"]]
                for _, rows in frame.groupby("group", sort=False)]
        return pd.concat(kept)

    # Most classes meet by chance. Bitmaps, which are far smaller than texts,
    # tell them apart before any text is sent.
    sketches = classes.filter("class IS NOT NULL").groupBy("class").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"))
    packs = max(1, members.count() * 300 // PACKED_BYTES)
    members = written(blocks.join(sketches, "class").withColumn("pack", F.pmod(F.xxhash64("group"), F.lit(packs)))
                      .groupBy("pack").applyInPandas(screen, "group long, class long"), "shingle-join-screened")

    # Groups with common members are compared in one place, so that a text is
    # sent once and not once for each of its groups.
    near = neighbourhoods(members)
    crowds = (members.join(near, "group").groupBy("near")
              .agg(F.ceil(F.approx_count_distinct("class") / BLOCK_MEMBERS).cast("int").alias("parts")))
    packs = max(1, members.select("class").distinct().count() * 4_000 // PACKED_BYTES)
    place = F.pmod(F.xxhash64("near", F.pmod("group", F.greatest("parts", F.lit(1)))), F.lit(packs))
    placed = (members.join(near, "group").join(crowds, "near").select(place.alias("pack"), "class", "group")
              .groupBy("pack", "class").agg(F.collect_set("group").alias("groups")))

    # One text stands for each class that meets another. It is found by its
    # digest as well, as keys may be null or repeated.
    stand_in = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "digest")).alias("own")
    stand_ins = (classes.filter("class IS NOT NULL").groupBy("class").agg(stand_in)
                 .join(members.select("class").distinct(), "class", "left_semi").select("class", "own.key", "own.digest"))
    named = docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("digest"), "text")
    texts = (named.join(stand_ins, named["key"].eqNullSafe(stand_ins["key"]) & (named["digest"] == stand_ins["digest"]))
             .select("class", "text").dropDuplicates(["class"]))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        sets, names, groups = [], [], defaultdict(list)
        for name, codes, own in zip(frame["class"], shingle_sets(frame["text"], length), frame["groups"], strict=True):
            for group in own:
                groups[group].append(len(sets))
            sets.append(codes)
            names.append(name)
        root, links = np.arange(len(sets)), []
        for members in sorted(set(map(tuple, groups.values())), key=len, reverse=True):
            links += link_members(sets, np.array(members), root, threshold)
        return pd.DataFrame([(names[a], names[b]) for a, b in links], columns=["a", "b"], dtype="int64")

    return placed.join(texts, "class").groupBy("pack").applyInPandas(compare, "a long, b long")


def neighbourhoods(members: DataFrame) -> DataFrame:
    """For each group, the least group within two steps over common members."""
    near = members.select("group", "class", F.col("group").alias("near"))
    for _ in range(2):
        by_class = near.groupBy("class").agg(F.min("near").alias("near"))
        by_group = members.join(by_class, "class").groupBy("group").agg(F.min("near").alias("near"))
        near = members.join(by_group, "group")
    return written(by_group, "shingle-join-near")


def rooted_classes(docs: DataFrame, length: int, threshold: int, key: str) -> tuple[DataFrame, DataFrame]:
    """What ``set_classes`` measures, and each class with the root of its component.

    ``first`` is the class's smallest key, with the digest of a text that has it.
    """
    measured = written(set_classes(docs, length, key), "shingle-join-sets")
    roots = components(class_links(docs, measured, length, threshold, key), "shingle-join-components")
    first = F.min(F.when(F.col("key").isNotNull(), F.struct("key", "digest"))).alias("first")
    classes = measured.filter("class IS NOT NULL").groupBy("class").agg(first)
    return measured, classes.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "root", F.coalesce("root", "class"))


def join_similar(docs: DataFrame, length: int = 5, threshold: int = 80, key: str = "doc_id") -> DataFrame:
    """Each document's key, number of shingles and component.

    Two documents are linked at a Jaccard similarity of ``threshold`` percent
    or more. ``component_id`` is the smallest key that links lead to. A text
    with fewer than ``length`` words is one shingle. Null and empty texts have
    none and are their own component. Rows that repeat a key are compared by
    their texts. Other columns are ignored.
    """
    measured, rooted = rooted_classes(docs, length, threshold, key)
    component = rooted.groupBy("root").agg(F.min("first.key").alias("component_id"))
    named = rooted.join(component, "root").select("class", "component_id")
    return measured.join(named, "class", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def without_near_copies(docs: DataFrame, length: int = 5, threshold: int = 80, key: str = "doc_id") -> DataFrame:
    """The document with the smallest key of each component, with all its columns.

    Different texts that share a key are documents of their own. Documents
    without a key can't be told apart, so all of them stay.
    """
    measured, rooted = rooted_classes(docs, length, threshold, key)
    chosen = (rooted.filter("first IS NOT NULL").groupBy("root")
              .agg(F.min(F.struct("first.key", "class", "first.digest")).alias("kept")).select("kept.key", "kept.digest"))
    wordless = measured.filter("class IS NULL AND key IS NOT NULL").groupBy("key").agg(F.min("digest").alias("digest"))
    digest = free_name(docs, "digest")
    kept = chosen.union(wordless).select(F.col("key").alias(key), F.col("digest").alias(digest))
    return (docs.withColumn(digest, F.xxhash64("text")).join(kept, [key, digest], "left_semi")
            .dropDuplicates([key, digest]).drop(digest).unionByName(docs.filter(F.col(key).isNull())))
