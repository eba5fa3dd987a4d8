"""Find benchmark passages inside training documents, tolerating substituted words.

A *seed* is a mask over a few consecutive words: the words under the mask are hashed together and the
others are ignored, so a substitution at an ignored place leaves the seed intact. Several masks
complement one another. Seeds of the benchmark are joined with the seeds at every place of every
document; around each hit the words of both texts are then compared one by one.

Everything is built from Spark expressions. The benchmark side is broadcast only after its rows have
been counted; a larger one is joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dashgov.llm.words import combined_hash, is_small, word_hashes

# Anything but letters and digits separates words, so punctuation and markup do not hide a passage.
SEPARATORS = r"[^\p{L}\p{N}]+"
# Word offsets that each mask looks at. Every mask covers SPAN words.
MASKS = ((0, 1, 2, 5, 7, 9), (0, 2, 3, 4, 8, 9), (0, 1, 4, 6, 8, 9))
SPAN = 10
# Words compared on either side of a hit.
MARGIN = 8
# Seeds are taken from pieces with this many places each, so no row carries a long text's words.
PIECE = 256


def _seeds(texts: DataFrame) -> DataFrame:
    """Every seed of every text: ``id, n_words, pos, seed``, and the piece of words it was taken from.

    ``texts`` has ``id, text``. ``piece`` begins ``MARGIN`` words before the place ``piece_start``; places
    before the text are null in it.
    """
    words = texts.select("id", word_hashes(F.col("text"), SEPARATORS).alias("words")) \
        .where(F.size("words") >= SPAN) \
        .select("id", F.size("words").alias("n_words"),
                F.concat(F.array_repeat(F.lit(None).cast("long"), MARGIN), "words").alias("words"))
    pieces = words.withColumn("piece_start", F.explode(F.sequence(F.lit(0), F.col("n_words") - SPAN, F.lit(PIECE)))) \
        .select("id", "n_words", "piece_start",
                F.slice("words", F.col("piece_start") + 1, PIECE + SPAN + 2 * MARGIN).alias("piece"))
    last = F.least(F.lit(PIECE - 1), F.col("n_words") - SPAN - F.col("piece_start"))
    places = pieces.withColumn("place", F.explode(F.sequence(F.lit(0), last)))
    seeds = F.array(*[combined_hash(F.col("piece"), F.col("place") + MARGIN, m, i) for i, m in enumerate(MASKS)])
    return places.select("id", "n_words", (F.col("piece_start") + F.col("place")).alias("pos"), "piece", "place",
                         F.explode(seeds).alias("seed"))


def _near() -> Column:
    """The words from ``MARGIN`` before a seed to ``MARGIN`` after it."""
    return F.slice("piece", F.col("place") + 1, SPAN + 2 * MARGIN)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.75,
                       min_words: int = 13) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per (document, item).

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are ignored.
    A hit counts when, in the window of up to ``SPAN + 2 * MARGIN`` words around it, at least
    ``min_share`` of the words are equal and the window holds ``min_words`` words (or the whole item, if
    that is shorter). It also counts when ``min_words`` words in a row are equal (at most ``SPAN + MARGIN``
    can be asked for), whatever surrounds them: so a copy from inside a longer item is found. Returns ``doc_id, item_id, first_hit`` (the first word under the earliest such
    seed, from 0), ``hits`` and ``best_share``.

    Null and empty texts, and items of under ``SPAN`` words, match nothing. Repeated documents or items
    with one id are treated as one text source: the row tells that any of them overlaps.
    """
    # Named apart from any input column: only ids and hashes go on.
    item_seeds = _seeds(benchmark.select(F.col("item_id").alias("id"), F.col("text"))).select(
        "seed", F.col("id").alias("item_id"), F.col("n_words").alias("item_size"), _near().alias("item_near"))
    places = _seeds(docs.select(F.col("doc_id").alias("id"), F.col("text")))
    # 300 bytes a row: 60 MB at most.
    if is_small(item_seeds, 200_000):
        hits = places.join(F.broadcast(item_seeds), "seed").withColumn("near", _near())
    else:
        hits = places.select("id", "seed", "pos", _near().alias("near")).join(item_seeds, "seed")
    pairs = F.zip_with("near", "item_near", lambda x, y: F.when(x == y, 1).when(x != y, 0))
    hits = hits.select(F.col("id").alias("doc_id"), "item_id", "item_size", "pos", F.filter(pairs, F.isnotnull).alias("pairs"))
    hits = hits.withColumns({"compared": F.size("pairs"), "equal": F.aggregate("pairs", F.lit(0), lambda n, x: n + x)})
    share = F.col("equal") / F.col("compared")
    # One digit for each pair of words: 1 where they are equal.
    copied = F.array_join(F.transform("pairs", lambda x: x.cast("string")), "").contains("1" * min_words)
    alike = (share >= min_share) & (F.col("compared") >= F.least(F.lit(min_words), "item_size"))
    return hits.where(alike | copied) \
        .groupBy("doc_id", "item_id").agg(F.min("pos").cast("long").alias("first_hit"),
                                          F.count(F.lit(1)).alias("hits"), F.max(share).alias("best_share"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return docs.join(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(*docs.columns)


def leaked_benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the ``documents`` table that holds a passage of the ``benchmark`` table."""
    return benchmark_overlaps(spark.read.parquet(f"{root}/documents.parquet"),
                              spark.read.parquet(f"{root}/benchmark.parquet"))
