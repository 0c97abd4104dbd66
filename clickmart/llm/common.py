"""Helpers shared by the operators: words and their codes, lineage cuts, components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.session import new_run_dir

# A word is a run of characters other than the space and the control
# characters from tab to carriage return, which is what bytes.split() cuts at.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null; stays inside the JVM."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))), F.lit(0)).cast("long")


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    Cuts the lineage in a way that survives lost executors, and tells the
    optimizer the table's true size.
    """
    path = new_run_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, wanted: str) -> str:
    """A column name that the table does not use yet (names ignore case)."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def scramble(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (a bijection, so it adds no collisions)."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def _factors(length: int, base: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64, from the 0th on."""
    factors = np.full(length, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = scramble(_factors(257, _BASE)[1:])
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_powers = {base: _factors(1 << 16, base) for base in (_BASE, pow(_BASE, -1, 1 << 64))}


def _power(base: int, length: int) -> np.ndarray:
    if len(_powers[base]) < length:
        _powers[base] = _factors(2 * length, base)
    return _powers[base]


def word_codes(texts: list[bytes], fold_case: bool = False, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all words of some texts, and where each text's words start.

    The starts have one entry more than there are texts. Words are cut at white
    space; ``plain`` also cuts at ASCII punctuation. ``fold_case`` and
    ``plain`` ignore the case of A to Z. A word's code is a polynomial of its
    bytes, taken from running sums over all texts at once.
    """
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    values, gaps = _BYTE_VALUES, _WHITE
    if fold_case or plain:
        values = values.copy()
        values[65:91] = values[97:123]
    if plain:
        gaps = gaps | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
    gap = gaps[raw]
    begin = np.flatnonzero(gap[:-1] & ~gap[1:])
    end = np.flatnonzero(~gap[:-1] & gap[1:])
    sums = values[raw]
    sums *= _power(_BASE, len(raw))[: len(raw)]
    np.cumsum(sums, out=sums)
    codes = (sums[end] - sums[begin]) * _power(pow(_BASE, -1, 1 << 64), len(raw))[begin]
    return scramble(codes), np.searchsorted(begin + 1, offsets)


def text_groups(texts: Iterable[str | None], size: int = 1_000_000) -> Iterator[list[bytes]]:
    """Texts as UTF-8, null as empty, in lists of about ``size`` bytes (or one text)."""
    group, held = [], 0
    for text in texts:
        data = text.encode("utf-8", "replace") if text else b""
        if group and held + len(data) > size:
            yield group
            group, held = [], 0
        group.append(data)
        held += len(data)
    if group:
        yield group


def gram_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit code for every run of ``length`` consecutive words."""
    count = len(codes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total += codes[k : k + count] * np.uint64(pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64))
    return scramble(total)


def components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """Connected components of a table of links (a, b): every linked node and its smallest one.

    Alternates between linking each node's larger neighbours, then its smaller
    ones, to the least node around it, until nothing changes. Every round is
    written to the shared folder. Returns (node, root).
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a > b").distinct(), purpose)
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        joined = large.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(joined.select("a", "root"))
        edges = written(small.filter("a > b").distinct(), purpose)
        last, mark = mark, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
