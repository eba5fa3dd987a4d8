"""Token ids of long texts by byte-pair encoding in parts, and texts from token ids.

A long text is halved until its parts are short. The parts are encoded on their own, all at once, and joined in pairs
up the tree. Where two parts meet, their ids may differ from those of the whole. So the text around the join is
encoded anew, from a token of the left part to one of the right part, and the window grows until its first and last
ids are those that the two parts have there. Merges depend on neighbouring tokens only: if two tokens stay apart when
they are encoded together, they stay apart in any text, so what lies outside the window is right as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashgov.llm.tokens import chunks_of_texts, encoder, tokenizer_file

# Parts of a text have at most this many bytes.
LEAF_BYTES = 2048
# Characters of text that a worker encodes at once.
CHUNK_CHARS = 500_000


def _byte_signs() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: itself if it can be seen, else the next from 256."""
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    unseen = sorted(set(range(256)) - set(seen))
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(unseen)}


class TreeEncoder:
    """Encodes and decodes by a byte-level vocabulary file of the tokenizers library.

    Strings of special tokens inside a text are those tokens, as the library has it by default.
    """

    def __init__(self, path: str, leaf_bytes: int = LEAF_BYTES) -> None:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._leaf = leaf_bytes
        self._words = encoder(path)
        added = {i: t.content for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._added, signs = list(added.values()), _byte_signs()
        tokens = self._tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self._bytes[i] = added[i].encode() if i in added else bytes(signs[c] for c in token)
        self._sizes = np.array([len(b) for b in self._bytes])
        # A window reaches past any special token that the join cuts, and past what the word pattern looks ahead.
        self._reach = max([16, *[len(t.encode()) + 1 for t in added.values()]])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.int32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _leaf_ids(self, leaves: list[str]) -> list[np.ndarray]:
        """The ids of short texts; words met before are not encoded again."""
        ids = [np.frombuffer(b, dtype=np.int32) for b in self._words.encode(leaves)]
        for i, leaf in enumerate(leaves):
            if any(t in leaf for t in self._added):  # the memory of words knows no special tokens
                ids[i] = self._ids([leaf])[0]
        return ids

    def _parts(self, data: bytes) -> list[int]:
        """Where the parts of a text begin, with its end: halves of halves, cut between characters."""
        n = 1
        while len(data) > n * self._leaf:
            n *= 2
        cuts = [len(data) * i // n for i in range(n + 1)]
        for i in range(1, n):
            while data[cuts[i]] & 0xC0 == 0x80:
                cuts[i] -= 1
        return cuts

    def _outside(self, data: bytes, ids: np.ndarray, at: int, reach: int, way: int) -> tuple[int, int]:
        """How many of a part's ids stay out of a window that goes ``reach`` bytes or more from ``at``, and where it ends.

        ``way`` is -1 for the part before ``at`` and 1 for the one after it. Windows end between characters.
        """
        near = (ids[::-1] if way < 0 else ids)[:2 * reach]  # tokens have a byte or more
        ends = at + way * self._sizes[near].cumsum()
        for i in np.flatnonzero(np.abs(ends - at) >= reach):
            if ends[i] == len(data) or data[ends[i]] & 0xC0 != 0x80:
                return len(ids) - 1 - int(i), int(ends[i])
        return 0, at + way * int(self._sizes[ids].sum())

    def _join(self, data: bytes, left: np.ndarray, right: np.ndarray, at: int) -> np.ndarray:
        """The ids of two neighbouring parts of ``data`` that meet at byte ``at``."""
        reach = self._reach
        while True:
            before, begin = self._outside(data, left, at, reach, -1)
            after, end = self._outside(data, right, at, reach, 1)
            window = self._ids([data[begin:end].decode()])[0]
            if (not before or window[0] == left[before]) and (not after or window[-1] == right[-after - 1]):
                return np.concatenate([left[:before], window, right[len(right) - after:]])
            reach *= 2

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, equal to those that the library gives the whole text."""
        data = [t.encode() for t in texts]
        cuts = [self._parts(d) for d in data]
        leaves = iter(self._leaf_ids([d[a:b].decode() for d, c in zip(data, cuts, strict=True) for a, b in zip(c, c[1:])]))
        out = []
        for d, c in zip(data, cuts, strict=True):
            parts = [next(leaves) for _ in c[1:]]
            while len(parts) > 1:
                parts = [self._join(d, parts[i], parts[i + 1], c[i + 1]) for i in range(0, len(parts), 2)]
                c = c[::2]
            out.append(parts[0])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, with the strings of special tokens."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode(errors="replace")


@cache
def tree_encoder(path: str) -> TreeEncoder:
    """The encoder of a vocabulary file; one per Python worker."""
    return TreeEncoder(path)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, decoded`` for each row of ``docs`` (``doc_id, text``); ``decoded`` is the text that the ids stand for.

    A null text is an empty one and has no ids. ``vocabulary`` is a byte-level file of the tokenizers library that
    every executor can open.
    """
    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in chunks_of_texts(texts, CHUNK_CHARS):
                ids = tree_encoder(vocabulary).encode(texts[a:b])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array(map(tree_encoder(vocabulary).decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all of ``documents``: how many ids each has, and digests of the ids and of the decoded text.

    A null text is an empty one. Rows with a repeated or null ``doc_id`` stay rows of their own.
    """
    encoded = encode_texts(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
