"""Token counts by a two-tier lookup inside the map tasks.

The first tier is a small table of token counts of frequent words, broadcast
to all tasks. The second is each worker's cache, which fills as it meets other
words. A word is cut into pre-tokens, and only a pre-token new to the worker
is encoded. Nothing is shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words and pre-tokens that one worker keeps; a full cache starts anew.
CACHED_WORDS = 1_000_000

# Texts read for the frequent words, and words in their table. They only
# decide which words are known from the start, never a count.
SAMPLED_TEXTS = 2_000
FREQUENT_WORDS = 50_000


class TokenLengths(dict):
    """Tokens by white-space separated word, for tokenizers that drop white space.

    No pre-token of such a tokenizer spans white space, so the count of a
    text is the sum over its words.
    """

    def __init__(self, definition: str, known: dict[bytes, int] | None = None):
        super().__init__(known or {})
        self.known = known or {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        if not steps or steps[0]["type"] != "Split" or not steps[0]["invert"] or r"\s" not in str(steps[0]["pattern"]):
            raise ValueError("the tokenizer must drop white space")
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.pieces: dict[str, int] = {}

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        # Up to U+00FF, lower case is all that normalization changes; other
        # words and those with special strings go to the tokenizer whole.
        if text.isprintable() and max(text) <= "\xff" and not any(s in text for s in self.special):
            length = sum(map(self.piece, self.pattern.findall(text.lower())))
        else:
            length = self.encoded(text)
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.update(self.known)
        self[word] = length
        return length

    def piece(self, piece: str) -> int:
        length = self.pieces.get(piece)
        if length is None:
            if len(self.pieces) >= CACHED_WORDS:
                self.pieces.clear()
            length = self.pieces[piece] = self.encoded(piece)
        return length

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, text.encode("utf-8", "replace").split())) if text else 0


def frequent_lengths(docs: DataFrame, definition: str) -> dict[bytes, int]:
    """Token counts of the words that lead in a bounded number of texts."""
    words: Counter[bytes] = Counter()
    for row in docs.select("text").filter("text IS NOT NULL").limit(SAMPLED_TEXTS).toLocalIterator():
        words.update(row[0].encode().split())
    lengths = TokenLengths(definition)
    return {word: lengths[word] for word, _ in words.most_common(FREQUENT_WORDS)}


@lru_cache(maxsize=2)
def _worker_lengths(definition: str, table: tuple) -> TokenLengths:
    return TokenLengths(definition, dict(table))


def token_count(docs: DataFrame, tokenizer_file: str) -> Column:
    """Number of tokens of ``docs.text``, as the tokenizer file's library counts them.

    No begin, end or padding tokens are added and nothing is truncated;
    special strings inside a text count as the library's default has it. Null
    and empty texts have 0 tokens. The file is read by the driver only.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, tuple(frequent_lengths(docs, definition).items())))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = _worker_lengths(*shared.value)
        for texts in batches:
            yield pd.Series([lengths.count(text) for text in texts], dtype="int64")

    return count(F.col("text"))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, key: str = "doc_id") -> DataFrame:
    """Key, UTF-8 bytes, tokens and whether the tokens exceed ``limit``, per document."""
    counted = docs.select(
        F.col(key), F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(docs, tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
