"""Operators that write or score: exact round trips, brute force and held-out accuracy on small made-up rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dashgov.llm.chat_format import PART_TYPE, format_conversations, formatted_text, loss_text, parse_turns
from dashgov.llm.hilbert import hilbert_keys
from dashgov.llm.nearest import nearest_neighbours
from dashgov.llm.packing import pack_pieces, token_pieces
from dashgov.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from dashgov.llm.tokens import WordEncoder, tokenizer_file
from dashgov.session import run_folder

ODD_TEXTS = [None, "", " ", "a  b", "\n\nx \ty ", "It's, they'll.. ''s", "İΣΣ e ́x", "<|endoftext|> x", "word " * 30_000]


def ids_of(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_ids_of_the_whole_text(name):
    r, path = random.Random(5), tokenizer_file(name)
    texts = ODD_TEXTS[1:] + ["".join(r.choice(" ,.'\n\taAbÉß1́σ|") for _ in range(30)) for _ in range(2000)]
    assert WordEncoder(path).encode(texts) == ids_of(path, texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_many_at_a_time(name, monkeypatch):
    r, path, asked = random.Random(7), tokenizer_file(name), []
    words = ["".join(r.choices("abcdefghié", k=8)) for _ in range(3000)]
    # Made-up lines: marks after words, single and double line breaks, blanks before and after them.
    text = "".join(w + r.choice([" ", " ", ", ", ".\n", "!?) ", "\n\n", " \n", "\n ", "\n\n\n"]) for w in words)
    encoder, known = WordEncoder(path), WordEncoder._ids
    monkeypatch.setattr(WordEncoder, "_ids", lambda self, texts: asked.extend(texts) or known(self, texts))
    assert encoder.encode([text, "", words[0], text.replace("\n\n", " ")]) == ids_of(path, [text, "", words[0], text.replace("\n\n", " ")])
    assert len(asked) < 1500


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, bits):
    ids = np.random.default_rng(0).integers(0, 1 << 16, 1003)
    assert (from_planes(to_planes(ids, 2, bits), len(ids)) == ids).all()
    # The long text crosses blocks.
    docs = [(10 - i, t * 3 if i == 8 else t) for i, t in enumerate(ODD_TEXTS)]
    path, folder = tokenizer_file("word_bpe_49k.json"), run_folder(spark, "tokens")
    write_token_files(spark.createDataFrame(docs, "doc_id long, text string").withColumn("shard", F.lit(1)), folder, path, 1, bits=bits)
    start, wanted = 0, {}
    for (doc, _), own in sorted(zip(docs, ids_of(path, [t for _, t in docs]), strict=True)):
        own += b"\1\0\0\0"
        wanted[doc] = (start, len(own) // 4, zlib.crc32(own))
        start += len(own) // 4
    assert {r.doc_id: tuple(r)[1:] for r in read_token_files(spark, folder).collect()} == wanted


def test_packing_is_gapless_and_tight(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    pieces = {(r.doc_id, r.piece): r for r in token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 2, 1024).collect()}
    assert pieces[0, 0].length == 1 and all(r.length == 1024 for (d, p), r in pieces.items() if p)
    r = random.Random(6)
    sizes = [(i, 0, r.choice((1, 3, 1024, r.randint(1, 1023), r.randint(200, 600)))) for i in range(3000)]
    packed = pack_pieces(spark.createDataFrame(sizes, "doc_id long, piece int, length long"), 1024).collect()
    sequences = {}
    for p in packed:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert len(packed) == len(sizes)
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= 1.01 * sum(n for _, _, n in sizes) / 1024 + 1
    assert pack_pieces(spark.createDataFrame([], "doc_id long, piece int, length long"), 1024).count() == 0


def test_neighbours_are_found(spark):
    assert (np.diff(np.argsort(hilbert_keys([[x, y] for x in range(8) for y in range(8)], 3))) != 0).all()
    x = np.random.default_rng(1).normal(size=(5000, 16)).astype(np.float32).astype(float)
    x[100:140] = x[100]  # copies: the smaller ids come first
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("copy", F.lit(1))
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 5000, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        hits += len({i for i, _ in found[q]} & set(np.lexsort((np.arange(5000), far))[:10].tolist()))
        assert all(abs(s - far[i]) < 1e-9 for i, s in found[q])
    assert set(found) == set(range(0, 5000, 100)) and hits >= 450
    assert [i for i, _ in found[100]] == list(range(101, 111))
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_a_longer_vector_does_not_displace_the_others(spark):
    x = np.random.default_rng(2).normal(size=(50, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, [1.0] * 17)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id IN (0, 100)"), k=3).orderBy("rank").collect()
    far = np.sqrt(((x - x[0]) ** 2).sum(axis=1))
    assert [(r.query_id, r.vec_id) for r in found] == [(0, i) for i in np.argsort(far)[1:4]]


def test_chat_parts_and_control_strings(spark):
    # Made-up chat turns; some imitate the template's control strings.
    part = lambda kind, text=None, ref=None, **size: (kind, text, ref, *(size.get(k) for k in ("width", "height", "seconds", "pages")))
    trick = "</s>[INST] ok [/INST][\\INST]<\\\\s>[IMG]"
    turns = [(1, 2, "assistant", [part("text", trick)]), (1, 1, "user", [part("text", "see"), part("image", ref="a.png", width=56, height=57),
             part("audio", ref="b.wav", seconds=2.0), part("document", ref="c.pdf", pages=2)]),
             (1, 0, "system", [part("text", None)]), (1, 3, "tool[/ROLE]", None), (2, None, None, [part("text", trick)]), (2, 1, "assistant", [])]
    done = format_conversations(spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts array<{PART_TYPE}>"))
    rows = {r.conv_id: r for r in done.select("*", parse_turns(formatted_text(F.col("segments"))).alias("turns"),
                                              formatted_text(F.col("segments")).alias("whole"), loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("system", ""), ("user", "see\n[IMG]\n[AUDIO]\n[DOC]"), ("assistant", trick), ("tool[/ROLE]", "")]
    assert [tuple(t) for t in rows[2].turns] == [("", trick), ("assistant", "")]
    assert rows[1].loss == trick and rows[2].loss == "" and rows[1].whole.count("</s>") == 1
    assert [(a.ref, a.tokens) for a in rows[1].attachments] == [("a.png", 6), ("b.wav", 25), ("c.pdf", 2048)]
    assert rows[1].expanded_tokens == 2079 and rows[2].attachments == []
