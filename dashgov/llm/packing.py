"""Pack tokenized documents into training sequences with a grouping genetic algorithm.

A solution is a set of filled sequences. A crossover takes whole well-filled sequences of one parent into
the other, dissolves the sequences that held the same documents, and puts the displaced documents back by
best fit, largest first. Documents are dealt into shards of a bounded size. Several islands evolve each
shard apart; between epochs each island's best solution migrates to the next.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashgov.llm.tokens import CACHED_WORDS, chunks_of_texts, encoder, tokenizer_file
from dashgov.session import materialize

SHARD_PIECES = 16_384
ISLANDS, EPOCHS, POPULATION, GENERATIONS = 2, 2, 4, 6


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, with_ids: bool = False,
                 cached_words: int = CACHED_WORDS) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) and cut those longer than ``capacity`` into pieces of that length.

    Of a cut document the first piece may be shorter. ``end_id`` follows each document; a null text is an
    empty one. Returns ``doc_id, piece, start, length, ids_crc32``, and the ``ids`` themselves on request.
    Each worker remembers up to twice ``cached_words`` words.
    """
    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        encode, end = encoder(vocabulary, cached_words).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for a, b in chunks_of_texts(texts.to_pylist()):
                rows = []
                for doc, ids in zip(doc_ids[a:b], encode([t or "" for t in texts[a:b].to_pylist()]), strict=True):
                    ids += end
                    n = len(ids) // 4
                    starts = [0, *range(n % capacity or capacity, n, capacity), n]
                    rows += [(doc, k, i, j - i, zlib.crc32(ids[4 * i:4 * j]), *([array("i", ids[4 * i:4 * j])] * with_ids))
                             for k, (i, j) in enumerate(zip(starts, starts[1:], strict=False))]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *([pa.list_(pa.int32())] * with_ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] * with_ids)])
        pa.default_memory_pool().release_unused()  # the worker may serve other jobs next

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(sizes, items, place, room: list[int], capacity: int) -> None:
    """Put ``items`` (in this order) into the bins with the least sufficient room, else into new ones.

    ``place[i]`` becomes the bin of item ``i``; ``room`` has what is free in each bin and grows by new bins.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    there = 0  # bit r: some bin has room r
    for b, r in enumerate(room):
        by_room[r].append(b)
        there |= 1 << r
    for i in items:
        size = sizes[i]
        fits = there >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                there ^= 1 << r
        else:
            r, b = capacity, len(room)
            room.append(capacity)
        place[i] = b
        room[b] = r = r - size
        by_room[r].append(b)
        there |= 1 << r


def crossover(sizes, taker, giver, capacity: int, random):
    """A copy of ``taker`` that has some of the best-filled bins of ``giver``."""
    import numpy as np
    fill = np.bincount(giver, weights=sizes)
    full = np.flatnonzero(fill >= max(np.median(fill), 0.98 * capacity))
    chosen = np.zeros(len(fill), dtype=bool)
    chosen[full[random.random(len(full)) < 0.4]] = True
    given = chosen[giver]
    broken = np.zeros(taker.max() + 1, dtype=bool)
    broken[taker[given]] = True
    kept = ~broken[taker] & ~given
    child = np.empty_like(taker)
    # Numbers of the kept and the given bins, without gaps.
    _, child[kept] = np.unique(taker[kept], return_inverse=True)
    first = child[kept].max() + 1 if kept.any() else 0
    _, own = np.unique(giver[given], return_inverse=True)
    child[given] = own + first
    loose = np.flatnonzero(~kept & ~given)
    settled = kept | given
    room = (capacity - np.bincount(child[settled], weights=sizes[settled])).astype(int).tolist() if settled.any() else []
    place: dict[int, int] = {}
    best_fit(sizes.tolist(), loose[np.argsort(-sizes[loose], kind="stable")].tolist(), place, room, capacity)
    child[loose] = [place[i] for i in loose.tolist()]
    return child


def fitness(sizes, bins) -> tuple[int, float]:
    """Fewer bins are better, then unequal filling, which leaves room in one place."""
    import numpy as np
    fill = np.bincount(bins, weights=sizes)
    return -len(fill), float((fill ** 2).sum())


def evolve(sizes, elites: list, capacity: int, seed: int):
    """The best solution after some generations, from ``elites`` and new solutions."""
    import numpy as np
    random, population = np.random.default_rng(seed), list(elites)
    known = sizes.tolist()
    while len(population) < POPULATION:
        # Best fit in falling order of sizes that are blurred a little, but for the first.
        blur = random.uniform(0, 0.1, len(sizes)) * capacity * bool(population)
        place, room = np.empty(len(sizes), dtype=np.int64), []
        best_fit(known, np.argsort(-(sizes + blur), kind="stable").tolist(), place, room, capacity)
        population.append(place)
    population.sort(key=lambda p: fitness(sizes, p), reverse=True)
    least = -(-int(sizes.sum()) // capacity)
    for _ in range(GENERATIONS):
        if -fitness(sizes, population[0])[0] <= least:
            break
        a, b = random.permutation(len(population))[:2]
        population.append(crossover(sizes, population[a], population[b], capacity, random))
        population.sort(key=lambda p: fitness(sizes, p), reverse=True)
        population.pop()
    return population[0]


_STATE = "shard long, island int, guest int, _row long, length long, bin long"


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a sequence and a place there: ``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` has ``length``, from 1 to ``capacity``; its other columns are kept. Every row is packed, also one
    whose ids are null or repeated. An empty table gives an empty one.
    """
    columns = pieces.columns
    # The rows are written with numbers of their own, by which they get their places.
    pieces, _ = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    alone = pieces.where(F.col("length") == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    loose = pieces.where(F.col("length") < capacity)
    shards = max(1, -(-loose.count() // SHARD_PIECES))
    state = loose.select(F.pmod(F.xxhash64("_row"), F.lit(shards)).alias("shard"),
                         F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])).alias("island"),
                         F.lit(0).alias("guest"), "_row", "length", F.lit(-1).cast("long").alias("bin"))

    def solutions(rows):
        """The shard's sizes and the solutions that ``rows`` hold, in one order of pieces."""
        rows = rows.sort_values(["guest", "island", "_row"])
        n = len(rows) // len(rows[["guest", "island"]].drop_duplicates())
        found = [rows["bin"].to_numpy()[i:i + n] for i in range(0, len(rows), n)]
        return rows.iloc[:n].copy(), [f for f in found if f[0] >= 0]

    def epoch(rows):
        own, elites = solutions(rows)
        seed = int(own["shard"].iloc[0]) * ISLANDS + int(own["island"].iloc[0])
        return own.assign(bin=evolve(own["length"].to_numpy(), elites, capacity, seed), guest=0)

    def settle(rows):
        own, elites = solutions(rows)
        sizes = own["length"].to_numpy()
        own = own.assign(bin=max(elites, key=lambda p: fitness(sizes, p))).sort_values(["bin", "_row"])
        own["offset"] = own.groupby("bin")["length"].cumsum() - own["length"]
        own["sequence_id"] = own["shard"] * 2 ** 32 + own["bin"]
        return own[["_row", "sequence_id", "offset"]]

    for i in range(EPOCHS):
        if i:
            guests = state.withColumns({"island": (F.col("island") + 1) % ISLANDS, "guest": F.lit(1)})
            state = state.unionByName(guests)
        state, _ = materialize(state.groupBy("shard", "island").applyInPandas(epoch, _STATE), "packing")
    placed = state.groupBy("shard").applyInPandas(settle, "_row long, sequence_id long, offset long")
    return loose.join(placed, "_row").unionByName(alone).select(*columns, "sequence_id", "offset")


def packed_sequences(docs: DataFrame, capacity: int = 1024, with_ids: bool = False,
                     cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens: a row per piece of a document.

    With ``ids``, a sequence is its pieces' ids in the order of ``offset``. Null texts are empty documents, which
    have their end id only; repeated and null ``doc_id`` are packed like others.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 2, capacity, with_ids, cached_words), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All of ``documents`` packed into sequences of 1024 tokens."""
    return packed_sequences(spark.read.parquet(f"{root}/documents.parquet"))
