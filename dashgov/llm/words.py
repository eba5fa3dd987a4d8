"""Word hashes and word positions as Spark expressions, and the choice of broadcasting a small side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows up to which a side of a join may be broadcast: some 40 bytes a row, so 20 MB at most.
BROADCAST_ROWS = 500_000


def word_hashes(text: Column, separators: str) -> Column:
    """64-bit hashes of a text's lower-cased words, in order; ``separators`` is a regex of a run between words.

    A null or empty text has no words.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), separators), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def combined_hash(words: Column, start: Column, offsets: Sequence[int], salt: int = 0) -> Column:
    """One hash of the words at ``start + offset`` (from 0) for each offset."""
    return F.xxhash64(F.lit(salt), *[F.get(words, start + o) for o in offsets])


def with_positions(df: DataFrame, words: str, span: int, name: str) -> DataFrame:
    """A row for each place where ``span`` consecutive words of the array column ``words`` begin."""
    longest = F.size(words) - span
    return df.where(longest >= 0).withColumn(name, F.explode(F.sequence(F.lit(0), longest)))


def is_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``rows`` rows; reads no more than are needed to tell."""
    return df.limit(rows + 1).count() <= rows


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it is small; else Spark picks a join that shuffles both sides."""
    return F.broadcast(df) if is_small(df, rows) else df
