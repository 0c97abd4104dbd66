"""Fill-in-the-middle: a document's prefix, suffix and middle, in this order.

Cuts lie between tokens, so a document's tokens must be counted before they are
drawn. A rolling hash cuts texts into chunks at places that depend on their
content only, so equal passages give equal chunks in all documents. Each worker
keeps a summary per chunk, found by the chunk's whole content; adding summaries
counts a document's tokens, and only the chunk with a cut is looked at again.

A token is a word with the white space before it, or white space at the end.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.common import WORD_PATTERN, text_groups

# A chunk ends where the top bits of the hash of its last 16 bytes are 0.
CUT_BITS = 10
# Longer chunks are summed up without being kept.
KEPT_CHUNK = 1 << 14
KEPT_CHUNKS = 20_000

WHITE = frozenset(b" \t\n\v\f\r")
CONTINUATION = bytes(range(0x80, 0xC0))
WORD = re.compile(WORD_PATTERN.encode())
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)

Summary = tuple[int, bool, bool, int]


def chunk_ends(data: bytes) -> np.ndarray:
    """Ends of all chunks but the last: a rolling hash over 16 bytes, doubled in four steps."""
    rolling = BYTE_VALUES[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    return np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1


class ChunkSummaries(dict):
    """Summaries by chunk: words that end inside, white start, open word at the end, characters."""

    def __missing__(self, chunk: bytes) -> Summary:
        open_word = chunk[-1] not in WHITE
        summary = (len(chunk.split()) - open_word, chunk[0] in WHITE, open_word, len(chunk.translate(None, CONTINUATION)))
        if len(chunk) <= KEPT_CHUNK:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            self[chunk] = summary
        return summary


def token_cuts(chunks: list[bytes], summaries: ChunkSummaries, draws: Sequence[int]) -> tuple[int, ...]:
    """Tokens of a text, and the characters before each drawn cut, in rising order.

    A draw's remainder by the token count plus one is the number of tokens before its cut.
    """
    if not chunks:
        return 0, *(0 for _ in draws)
    found = [summaries[chunk] for chunk in chunks]
    # An open word ends with its chunk if white space or nothing follows.
    closed = [a[2] and b[1] for a, b in zip(found, found[1:], strict=False)] + [found[-1][2]]
    words = list(accumulate((s[0] + c for s, c in zip(found, closed, strict=True)), initial=0))
    chars = list(accumulate((s[3] for s in found), initial=0))
    count = words[-1] + (not found[-1][2])
    cuts = []
    for tokens in sorted(draw % (count + 1) for draw in draws):
        if tokens == 0:
            cuts.append(0)
        elif tokens > words[-1]:
            cuts.append(chars[-1])
        else:
            k = bisect_left(words, tokens) - 1
            word = next(islice(WORD.finditer(chunks[k]), tokens - words[k] - 1, None))
            cuts.append(chars[k] + len(chunks[k][: word.end()].translate(None, CONTINUATION)))
    return count, *cuts


_summaries = ChunkSummaries()


def cut_places(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Token count of each text, and the characters before its first and second drawn cut."""
    for texts, one, two in batches:
        rows, draws = [], zip(one.tolist(), two.tolist(), strict=True)
        for group in text_groups(texts):
            data = b"".join(group)
            ends = chunk_ends(data)
            starts = np.cumsum([0, *map(len, group)])
            low, high = np.searchsorted(ends, starts[:-1], "right"), np.searchsorted(ends, starts[1:], "left")
            ends = ends.tolist()
            for a, b, i, j in zip(starts[:-1].tolist(), starts[1:].tolist(), low.tolist(), high.tolist(), strict=True):
                at = [a, *ends[i:j], b]
                chunks = [data[x:y] for x, y in zip(at, at[1:], strict=False) if x < y]
                rows.append(token_cuts(chunks, _summaries, next(draws)))
        yield pd.DataFrame(rows, columns=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 42, rate: int = 50, suffix_first: int = 80,
                   marks: Sequence[str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """Each document's key, tokens, form, characters of prefix and middle, and output.

    ``rate`` percent of the documents are rearranged, drawn by key and
    ``seed``: ``suffix_first`` percent of them as suffix, prefix, middle
    (``spm``), the others as prefix, suffix, middle (``psm``), each behind its
    mark. The others stay ``plain``, and so do empty and null texts, texts that
    hold a mark, and documents without a key. Repeated rows give repeated rows;
    other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]
    drawn = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text")).select("key", "text", *draws)
    held = [F.col("text").contains(mark) for mark in marks]
    plain = (F.col("text") == "") | held[0] | held[1] | held[2] | F.coalesce(F.col("draw_2") % 100 >= rate, F.lit(True))
    form = F.when(plain, "plain").when(F.col("draw_3") % 100 < suffix_first, "spm").otherwise("psm")
    none = F.lit(0).cast("long")
    cut_at = F.pandas_udf(cut_places, "n long, first long, second long")
    cut = drawn.select("key", "text", form.alias("form"), cut_at(
        "text", F.coalesce("draw_0", none), F.coalesce("draw_1", none)).alias("cut"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(marks[0]), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(marks[2]), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(marks[1]), F.substring("text", second + 1, F.length("text")))
    moved = F.col("form") != "plain"
    return cut.select(
        F.col("key").alias(key), F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column, marks: Sequence[str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text from which ``fill_in_middle`` made an output of this form."""
    start = {"psm": marks[0], "spm": marks[1]}

    def parts(name: str) -> tuple[Column, Column, Column]:
        second = marks[1] if name == "psm" else marks[0]
        rest = F.substring(output, F.lit(len(start[name]) + 1), F.length(output))
        one = F.substring_index(rest, second, 1)
        two = F.substring_index(F.substring_index(rest, marks[2], 1), second, -1)
        return one, two, F.substring_index(rest, marks[2], -1)

    before, after, middle = parts("psm")
    behind, ahead, between = parts("spm")
    return (F.when(form == "psm", F.concat(before, middle, after))
            .when(form == "spm", F.concat(ahead, between, behind)).otherwise(output))
