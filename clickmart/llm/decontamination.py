"""Benchmark decontamination by greedy string tiling.

A benchmark item leaks into a document if the two share long runs of words
that cover most of the item, in whatever order. Fingerprints of five-word runs
(the Karp-Rabin part) find where item and document agree. Then the longest
common run whose words are still free is marked as a tile, again and again,
and the tiles' share of the item is its coverage.

Benchmarks are small next to the documents: their items go to all tasks in
blocks of bounded size, and the documents are never shuffled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.common import gram_codes, text_groups, word_codes

# Words of benchmark text that one block may hold (about 50 MB in a task).
BLOCK_WORDS = 1_000_000


def tile(runs: list[tuple[int, int, int]], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of common runs (length, place in document, place in item).

    The longest run is taken first; a run that meets words already taken is
    cut to its free parts, which compete again if they have ``least`` words.
    """
    waiting = [(-length, at, item_at) for length, at, item_at in runs]
    heapq.heapify(waiting)
    used: tuple[set[int], set[int]] = (set(), set())
    tiles = []
    while waiting:
        length, at, item_at = heapq.heappop(waiting)
        length = -length
        free = [at + k not in used[0] and item_at + k not in used[1] for k in range(length)]
        if all(free):
            tiles.append((length, at, item_at))
            used[0].update(range(at, at + length))
            used[1].update(range(item_at, item_at + length))
            continue
        start = None
        for k, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= least:
                    heapq.heappush(waiting, (start - k, at + start, item_at + start))
                start = None
    return tiles


class ItemBlock:
    """Fingerprints of some benchmark items, to hold documents against."""

    def __init__(self, keys: list, texts: list[str], run_words: int, coverage: float):
        self.keys, self.run_words, self.coverage = keys, run_words, coverage
        found, starts = word_codes([text.encode() for text in texts], plain=True)
        codes = [found[a:b] for a, b in zip(starts, starts[1:], strict=False)]
        self.lengths = [len(c) for c in codes]
        # Items too short for a fingerprint, by their words.
        self.whole: dict[bytes, list[tuple]] = defaultdict(list)
        for item, words in zip(keys, codes, strict=True):
            if 0 < len(words) < run_words:
                self.whole[words.tobytes()].append((item, 1, len(words), 1.0))
        grams = [gram_codes(c, run_words) for c in codes]
        items = np.repeat(np.arange(len(keys)), [len(g) for g in grams])
        places = np.concatenate([np.arange(len(g)) for g in grams] or [np.empty(0, np.int64)])
        self.grams = np.concatenate(grams or [np.empty(0, np.uint64)])
        order = np.argsort(self.grams, kind="stable")
        self.grams, self.items, self.places = self.grams[order], items[order], places[order]

    def search(self, texts: Iterable[str | None]) -> Iterator[list[tuple]]:
        """For each text, (item, tiles, covered words, coverage) of the items that leak into it."""
        for group in text_groups(texts):
            codes, starts = word_codes(group, plain=True)
            seeds = gram_codes(codes, self.run_words)
            first = np.searchsorted(self.grams, seeds, "left")
            hits = np.flatnonzero(np.append(self.grams, 0)[first] == seeds) if len(self.grams) else np.empty(0, int)
            bounds = np.searchsorted(hits, starts)
            for k, (begin, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
                own = hits[begin:end]
                own = own[own + self.run_words <= starts[k + 1]]
                if len(own):
                    yield self.tiled(seeds, first, own)
                else:
                    yield self.whole.get(codes[starts[k] : starts[k + 1]].tobytes(), [])

    def tiled(self, seeds: np.ndarray, first: np.ndarray, hits: np.ndarray) -> list[tuple]:
        """The items that leak into one text, whose common fingerprints are at ``hits``."""
        last = np.searchsorted(self.grams, seeds[hits], "right")
        shared: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for at, begin, end in zip(hits.tolist(), first[hits].tolist(), last.tolist(), strict=True):
            for k in range(begin, end):
                shared[int(self.items[k])][at - int(self.places[k])].append(at)
        found = []
        for item, diagonals in shared.items():
            needed = self.coverage * self.lengths[item]
            places = {at - shift + k for shift, ats in diagonals.items() for at in ats for k in range(self.run_words)}
            if len(places) < needed:
                continue
            runs = []
            for shift, ats in diagonals.items():
                breaks = [0, *(k for k in range(1, len(ats)) if ats[k] != ats[k - 1] + 1), len(ats)]
                runs += [(ats[b - 1] - ats[a] + self.run_words, ats[a], ats[a] - shift)
                         for a, b in zip(breaks, breaks[1:], strict=False)]
            tiles = tile(runs, self.run_words)
            covered = sum(length for length, _, _ in tiles)
            if covered >= needed:
                found.append((self.keys[item], len(tiles), covered, covered / self.lengths[item]))
        return found


def item_blocks(benchmark: DataFrame, run_words: int, coverage: float, key: str) -> Iterator[ItemBlock]:
    """The benchmark's items in blocks of at most ``BLOCK_WORDS`` words (or one item)."""
    keys, texts, words = [], [], 0
    for row in benchmark.select(key, "text").filter("text IS NOT NULL").toLocalIterator():
        length = len(row[1].split())
        if keys and words + length > BLOCK_WORDS:
            yield ItemBlock(keys, texts, run_words, coverage)
            keys, texts, words = [], [], 0
        keys.append(row[0])
        texts.append(row[1])
        words += length
    yield ItemBlock(keys, texts, run_words, coverage)


def leaked_items(docs: DataFrame, benchmark: DataFrame, run_words: int = 5, coverage: float = 0.5,
                 key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """One row for each document and benchmark item that leaks into it.

    Returns both keys, the number of tiles, the covered words and the
    coverage. Case and punctuation don't matter. An item under ``run_words``
    words leaks into texts that consist of just these words; within longer
    texts so few words prove nothing. Of equally long common runs, the first
    in the text is marked first. Items without words, null and empty texts
    match nothing; repeated rows each count. Texts are searched whole.
    """
    kinds = dict(docs.dtypes)[key], dict(benchmark.dtypes)[item_key]
    schema = f"`{key}` {kinds[0]}, `{item_key}` {kinds[1]}, tiles int, covered int, coverage double"

    def search(block: ItemBlock) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc, *leak) for doc, leaks in zip(batch[key], shared.value.search(batch["text"]), strict=True)
                        for leak in leaks]
                yield pd.DataFrame(rows, columns=[key, item_key, "tiles", "covered", "coverage"])

        return docs.select(key, "text").filter("text IS NOT NULL").mapInPandas(find, schema)

    return reduce(DataFrame.unionByName, map(search, item_blocks(benchmark, run_words, coverage, item_key)))


def free_of(shared: Broadcast) -> Callable[[str], Column]:
    """Whether no item of a shared block leaks into a text."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not leaks for leaks in shared.value.search(texts)], dtype=bool)

    return clean


def without_leaks(docs: DataFrame, benchmark: DataFrame, run_words: int = 5, coverage: float = 0.5,
                  item_key: str = "item_id") -> DataFrame:
    """The documents into which no benchmark item leaks, with all their columns."""
    for block in item_blocks(benchmark, run_words, coverage, item_key):
        docs = docs.filter(free_of(docs.sparkSession.sparkContext.broadcast(block))("text"))
    return docs
