"""Remove long passages that already occurred, byte by byte, with suffix arrays of the doubtful places.

Every window of ``LENGTH`` bytes has an anchor: the place of its smallest ``GRAM``-byte hash. Equal windows have
equal anchors, so windows can be dealt out by anchor and each task sees all copies of its own. Windows that
follow one another and share an anchor form a segment. Segments with equal bytes are settled by their order.
Only where an anchor has segments that differ, which is at the edges of copies, a suffix array over their
bytes tells which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashgov.llm.shingles import mix, powers, text_chunks
from dashgov.llm.suffix_array import permuted_common_prefixes, suffix_array
from dashgov.session import materialize

LENGTH, GRAM = 100, 32


def segments(data, ends):
    """Segments of a chunk of texts: ``text, first window, windows, anchor hash, content hash``, as arrays."""
    import numpy as np
    n, width = len(data), LENGTH - GRAM + 1
    if n < LENGTH:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2
    up, down = powers(1 << max(20, (n + 1).bit_length()))
    # Bytes count apart from each other here, capitals too.
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(
        mix(np.arange(1, 257, dtype=np.uint64))[data] * up[:n], dtype=np.uint64)])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[:n - GRAM + 1])
    # The smallest hash, then the leftmost, in every run of ``width`` places, by doubling.
    least = (grams & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:len(least) - (width - step)], least[width - step:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= ends[text + 1]
    windows = np.flatnonzero(inside)
    if not len(windows):
        return segments(data[:0], ends[:1])
    new = np.append(True, (anchor[windows[1:]] != anchor[windows[:-1]]) | (text[windows[1:]] != text[windows[:-1]]))
    first = windows[new]
    count = np.diff(np.append(np.flatnonzero(new), len(windows)))
    last = first + count - 1 + LENGTH
    content = mix((sums[last] - sums[first]) * down[first] + count.astype(np.uint64))
    return text[first], first - ends[text[first]], count, grams[anchor[first]], content


def _first_of_each(keys, docs, starts):
    """The order by keys, then document and place; and which rows are the first of their key there."""
    import numpy as np
    order = np.lexsort((starts, docs, *reversed(keys)))
    new = np.append(True, np.zeros(max(len(order) - 1, 0), dtype=bool))[:len(order)]
    for k in keys:
        new[1:] |= k[order[1:]] != k[order[:-1]]
    return order, new


_PACKED = "lot int, settled boolean, anchors array<long>, contents array<long>, docs array<long>, starts array<long>, counts array<long>"


def _deal(batches: Iterator, lots: int) -> Iterator:
    """All segments, packed by lot. Copies within a batch are settled at once, so a hot passage sends one each."""
    import numpy as np
    import pyarrow as pa
    turn = 0
    for batch in batches:
        ids, parts = batch.column(0).to_numpy(zero_copy_only=False), []
        for a, _, data, ends in text_chunks(batch.column(1)):
            text, *rest = segments(data, ends)
            parts.append((ids[a + text], *rest))
        if not parts:
            continue
        docs, starts, counts, anchors, contents = (np.concatenate(x) for x in zip(*parts, strict=True))
        order, new = _first_of_each((contents,), docs, starts)
        lot = (anchors[order] % np.uint64(lots)).astype(np.int64)
        # Settled ones need no company: they are spread evenly.
        lot[~new] = lots + (np.arange((~new).sum()) + turn) // 50_000 % lots
        turn += 50_000
        by_lot = np.argsort(lot, kind="stable")
        order, lot = order[by_lot], lot[by_lot]
        begins = np.flatnonzero(np.append(True, lot[1:] != lot[:-1])) if len(lot) else lot
        for i, j in zip(begins, np.append(begins[1:], len(lot)), strict=False):
            own, settled = order[i:j], bool(lot[i] >= lots)
            column = lambda x: pa.array([x[own].view(np.int64)], pa.list_(pa.int64()))
            none = pa.array([[]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(lot[i]) % lots], pa.int32()), pa.array([settled]), none if settled else column(anchors),
                 none if settled else column(contents), column(docs.astype(np.int64)), column(starts), column(counts)],
                ["lot", "settled", "anchors", "contents", "docs", "starts", "counts"])


def _settle(table):
    """Repeated segments, with a null anchor, and those that a suffix array has to look at."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def whole(rows, name):
        return rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) if rows.num_rows else np.zeros(0, np.int64)

    known, rest = table.filter(table["settled"]), table.filter(pc.invert(table["settled"]))
    anchors, contents, docs, starts, counts = (whole(rest, c) for c in ("anchors", "contents", "docs", "starts", "counts"))
    order, new = _first_of_each((anchors, contents), docs, starts)
    again, firsts = order[~new], order[new]
    own = anchors[firsts]
    alike = np.append(False, own[1:] == own[:-1]) if len(own) else np.zeros(0, dtype=bool)
    doubtful = firsts[alike | np.append(alike[1:], False)] if len(own) else firsts
    columns = [np.concatenate([whole(known, c), x[again], x[doubtful]])
               for c, x in (("docs", docs), ("starts", starts), ("counts", counts))]
    n = len(columns[0]) - len(doubtful)
    anchor = pa.array(np.concatenate([np.zeros(n, dtype=np.int64), anchors[doubtful]]), mask=np.arange(len(columns[0])) < n)
    return pa.table([*map(pa.array, columns), anchor], ["doc_id", "start", "n", "anchor"])


def _cut_out(batches: Iterator) -> Iterator:
    """The bytes of each doubtful segment."""
    import pyarrow as pa
    for batch in batches:
        rows = []
        for doc, text, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = (text or "").encode()
            rows += [(p["anchor"], doc, p["start"], p["n"], data[p["start"]:p["start"] + p["n"] - 1 + LENGTH]) for p in places]
        for i in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows[i:i + 10_000], strict=True), (pa.int64(),) * 4 + (pa.binary(),), strict=True)],
                ["anchor", "doc_id", "start", "n", "bytes"])


def _repeated_windows(table):
    """Runs of windows in doubtful segments that occurred earlier: ``doc_id, start, n``."""
    import numpy as np
    import pyarrow as pa
    docs, starts, counts = (table[c].to_numpy() for c in ("doc_id", "start", "n"))
    # Segments with a separator after each, then the end of the text.
    joined = np.frombuffer(b"\n".join([*table["bytes"].to_pylist(), b""]), dtype=np.uint8)
    size = counts + LENGTH
    begins = np.cumsum(size) - size
    text = np.append(joined.astype(np.int64) + 2, 0)
    text[begins + size - 1] = 1
    segment = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
    is_window = np.zeros(len(text), dtype=bool)
    is_window[begins[segment] + window] = True
    order = suffix_array(text, 258)
    order = order[is_window[order]]
    shared = permuted_common_prefixes(np.append(joined, np.zeros(8, dtype=np.uint8)), order, LENGTH)
    group = np.cumsum(shared[order] < LENGTH)
    owner = np.searchsorted(begins, order, side="right") - 1
    doc, place = docs[owner], starts[owner] + order - begins[owner]
    by, new = _first_of_each((group,), doc, place)
    again = by[~new]
    again = again[np.lexsort((place[again], doc[again]))]
    doc, place = doc[again], place[again]
    run = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1))) if len(doc) else again
    return pa.table([pa.array(doc[run]), pa.array(place[run]), pa.array(np.diff(np.append(run, len(doc))))],
                    ["doc_id", "start", "n"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of windows that occurred in a smaller document or earlier in the same: ``doc_id, start, n``.

    ``docs`` has ``doc_id, text`` (each id once) and is read twice. Windows have ``LENGTH`` bytes of UTF-8, begin at
    ``start`` and the ``n - 1`` places after it, and never cross documents. Null and shorter texts have none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lots = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs, _ = materialize(texts.mapInArrow(lambda b: _deal(b, lots), _PACKED).groupBy("lot").applyInArrow(
        _settle, "doc_id long, start long, n long, anchor long"), "segments")
    places = runs.where("anchor IS NOT NULL").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "n")).alias("places"))
    doubtful = texts.join(places, "doc_id").mapInArrow(
        _cut_out, "anchor long, doc_id long, start long, n long, bytes binary")
    found = doubtful.groupBy(F.pmod("anchor", F.lit(lots))).applyInArrow(
        lambda t: _repeated_windows(t), "doc_id long, start long, n long")
    return runs.where("anchor IS NULL").select("doc_id", "start", "n").unionByName(found)


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Removed is every byte of a repeated window. ``n_spans`` counts the runs removed and ``kept`` has the other bytes; a
    cut may fall inside a character. A null text is an empty one.
    """
    spans = repeated_windows(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        "start", (F.col("start") + F.col("n") - 1 + LENGTH).alias("end")))).alias("spans"))

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, kept, at, n = (text or "").encode(), [], 0, 0
                for span in spans or ():
                    if span["start"] > at or not n:
                        kept.append(data[at:span["start"]])
                        n += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, data[at:]])
                rows.append((doc, len(data), len(data) - len(kept), n, kept))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int64(),) * 4 + (pa.binary(),), strict=True)],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All of ``documents`` without passages of 100 bytes or more that occurred before, as digests."""
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
