"""All stages of the corpus pipeline in a row, from documents to packed token ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from dashgov.llm.packing import packed_sequences
from dashgov.llm.tokens import tokenizer_file


def texts_of(rows) -> list[str]:
    """What the packed ids stand for, per document, after a check that sequences have no gaps."""
    library, sequences, docs = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), {}, {}
    for r in rows:
        assert len(r.ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        docs.setdefault(r.doc_id, []).append((r.start, r.ids))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    return {doc: library.decode([i for _, ids in sorted(parts) for i in ids][:-1]) for doc, parts in docs.items()}


def test_rows_with_repeated_or_null_ids_are_packed(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "c"), (1, "c"), (2, None)], "doc_id long, text string")
    packed = packed_sequences(docs.withColumn("length", F.lit("x")), with_ids=True).collect()
    assert sorted((r.doc_id or 0, r.length) for r in packed) == [(0, 3), (0, 3), (1, 2), (1, 2), (2, 1)]
    assert len({r.sequence_id for r in packed}) == 1 and max(r.offset + r.length for r in packed) == 11
    assert packed_sequences(docs.limit(0)).count() == 0
