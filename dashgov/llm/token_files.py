"""Store a corpus as token ids in compressed byte or bit planes, with a chunk index.

Ids are cut into blocks of a fixed size. A block is transposed, so that all lowest bytes (or bits) come
first, then the next, and each such plane is compressed by zstandard: the high planes hold few distinct
values and shrink a lot. A folder of token files has two parquet tables: ``blocks`` with the planes, and
``index`` with each block's place in the corpus and the sizes of its planes, from which any range of ids
can be found without reading the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dashgov.llm.tokens import chunks_of_texts, encoder, tokenizer_file
from dashgov.session import run_folder

BLOCK_IDS = 1 << 16

_BLOCK_SCHEMA = ("shard int, block int, first_id long, n_ids int, plane_sizes array<int>, planes binary, "
                 "doc_ids array<long>, doc_n_ids array<int>, first_doc_begins long, last_doc_goes_on boolean")


def to_planes(ids, width: int, bits: bool) -> list[bytes]:
    """The planes of an array of unsigned 32-bit ids that need ``width`` bytes each, lowest byte first."""
    import numpy as np
    low = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    if not bits:
        return [np.ascontiguousarray(low[:, i]).tobytes() for i in range(width)]
    each = np.unpackbits(np.ascontiguousarray(low), axis=1, bitorder="little")
    return [np.packbits(each[:, i]).tobytes() for i in range(8 * width)]


def from_planes(planes: list[bytes], n: int):
    """The ids that ``to_planes`` was given; more than four planes are bits."""
    import numpy as np
    out = np.zeros((n, 4), dtype=np.uint8)
    if len(planes) <= 4:
        for i, p in enumerate(planes):
            out[:, i] = np.frombuffer(p, dtype=np.uint8)
    else:
        each = np.stack([np.unpackbits(np.frombuffer(p, dtype=np.uint8), count=n) for p in planes], axis=1)
        out[:, :len(planes) // 8] = np.packbits(each, axis=1, bitorder="little")
    return out.view("<u4").ravel()


def _blocks(batches: Iterator, path: str, end_id: int, width: int, bits: bool) -> Iterator:
    """The blocks of one partition's documents, which come in order."""
    import numpy as np
    import pyarrow as pa
    import zstandard
    from pyspark import TaskContext

    schema = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int32()),
        ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_n_ids", pa.list_(pa.int32())), ("first_doc_begins", pa.int64()), ("last_doc_goes_on", pa.bool_())])
    shard, press = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=1)
    encode, end = encoder(path).encode, np.array([end_id], dtype="<u4").tobytes()
    waiting, docs = bytearray(), []  # ids not yet in a block, and [doc_id, ids left] of their documents
    block, first_id, begins = 0, 0, 0

    def cut(n: int):
        nonlocal block, first_id, begins
        ids = np.frombuffer(bytes(waiting[:4 * n]), dtype="<u4")
        del waiting[:4 * n]
        planes = [press.compress(p) for p in to_planes(ids, width, bits)]
        own, left, next_begins = [], n, begins
        while left:
            doc, size = docs[0]
            own.append((doc, min(size, left)))
            left -= own[-1][1]
            if own[-1][1] == size:
                docs.pop(0)
                next_begins = first_id + n - left
            else:
                docs[0] = [doc, size - own[-1][1]]
        goes_on = next_begins != first_id + n
        row = {"shard": shard, "block": block, "first_id": first_id, "n_ids": n, "plane_sizes": [len(p) for p in planes],
               "planes": b"".join(planes), "doc_ids": [d for d, _ in own], "doc_n_ids": [k for _, k in own],
               "first_doc_begins": begins, "last_doc_goes_on": goes_on}
        block, first_id, begins = block + 1, first_id + n, next_begins
        return pa.RecordBatch.from_pylist([row], schema=schema)

    for batch in batches:
        doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
        for a, b in chunks_of_texts(texts.to_pylist()):
            for doc, ids in zip(doc_ids[a:b], encode([t or "" for t in texts[a:b].to_pylist()]), strict=True):
                waiting += ids + end
                docs.append([doc, len(ids) // 4 + 1])
            while len(waiting) >= 4 * BLOCK_IDS:
                yield cut(BLOCK_IDS)
    if waiting:
        yield cut(len(waiting) // 4)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, id_bytes: int = 2,
                      bits: bool = False) -> None:
    """Encode ``docs`` (``doc_id, text``) in ascending ``doc_id`` order into the new folder ``folder``.

    ``vocabulary`` is a file of the tokenizers library that every executor can open, ``end_id`` follows
    each document, ``id_bytes`` is what its largest id needs. A null text is an empty one. Repeated ids
    stay documents of their own. An empty table gives empty files.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _blocks(batches, vocabulary, end_id, id_bytes, bits), _BLOCK_SCHEMA) \
        .write.option("compression", "none").parquet(f"{folder}/blocks")
    blocks = docs.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    # One row per shard is all that the running total sees.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("ids_before"))
    blocks.select("shard", "block", "first_id", "n_ids", "plane_sizes").join(before, "shard") \
        .withColumn("first_id", F.col("first_id") + F.col("ids_before")).write.parquet(f"{folder}/index")


def _documents(batches: Iterator) -> Iterator:
    """Documents, or their parts in a block, with the ids' checksum or the ids themselves."""
    import pyarrow as pa
    import zstandard
    press = zstandard.ZstdDecompressor()
    for batch in batches:
        out = {k: [] for k in ("doc_id", "shard", "begins", "at", "n", "crc", "ids")}
        for row in batch.to_pylist():
            at, planes = 0, []
            for size in row["plane_sizes"]:
                planes.append(press.decompress(row["planes"][at:at + size]))
                at += size
            ids = from_planes(planes, row["n_ids"]).tobytes()
            at, last = 0, len(row["doc_ids"]) - 1
            for i, (doc, n) in enumerate(zip(row["doc_ids"], row["doc_n_ids"], strict=True)):
                begins = row["first_doc_begins"] if i == 0 else row["first_id"] + at
                whole = begins == row["first_id"] + at and not (i == last and row["last_doc_goes_on"])
                own = ids[4 * at:4 * (at + n)]
                for k, v in (("doc_id", doc), ("shard", row["shard"]), ("begins", begins), ("at", row["first_id"] + at),
                             ("n", n), ("crc", zlib.crc32(own) if whole else None), ("ids", None if whole else own)):
                    out[k].append(v)
                at += n
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("doc_id", pa.int64()), ("shard", pa.int32()), ("begins", pa.int64()), ("at", pa.int64()), ("n", pa.int64()),
            ("crc", pa.int64()), ("ids", pa.binary())]))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What token files hold, per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is of its ids as little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    parts = blocks.mapInArrow(_documents, "doc_id long, shard int, begins long, at long, n long, crc long, ids binary")
    before = spark.read.parquet(f"{folder}/index").select("shard", "ids_before").distinct()
    # Only documents that cross a block's end are put together again.
    crossing = parts.where("crc IS NULL").groupBy("doc_id", "shard", "begins").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "ids"))).alias("parts")).select(
        "doc_id", "shard", "begins", "n", F.crc32(F.aggregate(
            "parts", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))).alias("crc"))
    return parts.where("crc IS NOT NULL").select("doc_id", "shard", "begins", "n", "crc").unionByName(crossing) \
        .join(before, "shard").select("doc_id", (F.col("begins") + F.col("ids_before")).alias("start"),
                                      F.col("n").alias("n_tokens"), F.col("crc").alias("ids_crc32"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all of ``documents`` as token files in the shared work folder, and report what they hold."""
    folder = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer_file("word_bpe_49k.json"), 1)
    return read_token_files(spark, folder)
