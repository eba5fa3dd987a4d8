"""Whitening, clustering and tree encoding against direct computation, on small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from dashgov.llm import clustering, tree_encoding, whitening
from dashgov.llm.spectral import eigenvectors, polar_factor
from dashgov.llm.tokens import tokenizer_file
from dashgov.llm.vectors import whole_vectors
from dashgov.session import run_folder

ODD_VECTORS = [(900, None), (901, []), (902, [float("nan")] * 64), (903, [None] + [1.0] * 63), (904, [1.0]),
               (905, [float("inf")] * 64)]


def embeddings(spark, rows) -> str:
    """The folder of a table of these rows, with another column of the name that sums use."""
    root = run_folder(spark, "made-up")
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.selectExpr("*", "vec_id AS value", "'x' AS point").write.parquet(f"{root}/embeddings.parquet")
    return root


def vectors(n: int, seed: int) -> np.ndarray:
    """Vectors with a strong first direction, ties and repeated rows."""
    r = np.random.default_rng(seed)
    x = r.normal(size=(n, 64)) * 0.2 + np.outer(r.normal(size=n), np.linspace(0, 1, 64))
    x[1] = x[0]
    return np.round(x, 2).astype(np.float32)


@pytest.mark.parametrize("values", [[3.0, 2, 1], [1.0, 1, 1, 1], [5.0, 5, 1, 0, 0], [0.0, 0], [1e6, 1, 1e-6, 1e-6],
                                    list(range(40)), [7.0]])
def test_eigenvectors_by_division(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    a = turn @ np.diag(values) @ turn.T
    found, basis = eigenvectors(a)
    assert np.abs(found - sorted(values, reverse=True)).max() <= 1e-13 * max(1, max(values))
    assert np.abs(basis.T @ basis - np.eye(len(values))).max() < 1e-13
    assert np.abs(a @ basis - basis * found).max() <= 1e-12 * max(1, max(values))


def test_polar_factor_of_a_badly_scaled_matrix():
    values = np.array([1e4, -1, 1e-3, -1e-4])
    turn = np.linalg.qr(np.random.default_rng(4).normal(size=(4, 4)))[0]
    wanted = turn @ np.diag(np.sign(values)) @ turn.T
    assert np.abs(polar_factor(turn @ np.diag(values) @ turn.T) - wanted).max() < 1e-6


def test_whitening_equals_direct_computation(spark):
    x = vectors(300, 1)
    rows = [(i if i else None, v.tolist()) for i, v in enumerate(x)]  # one row has no id
    found = whitening.whitened_embeddings(spark, embeddings(spark, rows + ODD_VECTORS)).toPandas()
    whole = np.floor(64 * x.astype(float)).astype(np.int64) + 1_000_000
    values, basis = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    white = (whole - whole.mean(axis=0)) @ basis[:, :32] / np.sqrt(values[:32])
    deviation = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 300 * 32 and (found.n == 300).all() and found.identity_error.iloc[0] < 1e-9
    for component, own in found.groupby("component"):
        own = own.sort_values("vec_id", na_position="first")
        wanted = white[:, component - 1]
        assert np.abs(np.abs(own.whitened) - np.abs(wanted)).max() < 1e-6
        assert np.abs(own.explained / (values[component - 1] / values.sum()) - 1).max() < 1e-9
        assert own.deviation.tolist() == deviation.tolist()


def test_whitening_of_few_or_equal_vectors(spark):
    r = np.random.default_rng(5).normal(size=(4, 6))
    few = whitening.whitened_embeddings(spark, embeddings(spark, [(i, v.tolist()) for i, v in enumerate(r)]))
    assert few.count() == 4 * 3  # four points span three dimensions
    assert whitening.whitened_embeddings(spark, embeddings(spark, [(1, [2.0] * 6), (2, [2.0] * 6)])).count() == 0
    assert whitening.whitened_embeddings(spark, embeddings(spark, [(1, None)])).count() == 0


def plain_clusters(x: np.ndarray, ids: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clusters from all distances."""
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:40]
    centroids = x[first]
    for step in range(6):
        far = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = far.argmin(axis=1)
        if step < 5:
            centroids = np.array([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return nearest, far.min(axis=1), centroids


@pytest.mark.parametrize("n", [7, 400])
def test_clusters_equal_those_of_all_distances(spark, n):
    x = vectors(n, 2)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = clustering.clustered_embeddings(spark, embeddings(spark, rows + ODD_VECTORS + [(906, [1e9] * 64)]))
    whole = np.floor(256 * x.astype(float)).astype(np.int64)
    nearest, far, centroids = plain_clusters(whole, list(range(n)))
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    wanted = {(i, int(c), int(d), int(far[nearest == c].sum()), int(far.sum()), digest[c])
              for i, (c, d) in enumerate(zip(nearest, far, strict=True))}
    assert set(map(tuple, found.collect())) == wanted
    assert clustering.clustered_embeddings(spark, embeddings(spark, ODD_VECTORS)).count() == 0


def test_rotated_coordinates_rule_most_centroids_out():
    x = (vectors(2000, 6).astype(float) * 256).astype(np.int64)
    directions = np.linalg.eigh(np.cov(x.T))[1][:, ::-1][:, :16]
    rotation = clustering.Rotation(x.mean(axis=0), directions)
    nearest, far, computed = clustering.nearest_centroids(x, *rotation.apply(x), x[:40], rotation)
    all_far = ((x[:, None] - x[:40]) ** 2).sum(axis=2)
    assert (nearest == all_far.argmin(axis=1)).all() and (far == all_far.min(axis=1)).all()
    assert computed < all_far.size / 2


def test_joined_parts_have_the_ids_of_the_whole_text():
    path, r = tokenizer_file("byte_bpe_50k.json"), random.Random(8)
    bits = ["'s", "'re", "'", "!", "  ", " ", "\n", "\t", "re", " street", "日本", "é", "́", "1", "99", "<|endoftext|>", "<|",
            "a", "aa", "😀"]
    texts = ["".join(r.choice(bits) for _ in range(r.randint(1, 90))) for _ in range(1500)]
    texts += ["", "a" * 3000, " " * 3000, "ab" * 999, "".join(r.choice("abcdefgh") for _ in range(5000))]
    library = Tokenizer.from_file(path)
    wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for leaf in (16, 100):
        encoder = tree_encoding.TreeEncoder(path, leaf)
        assert [ids.tolist() for ids in encoder.encode(texts)] == wanted
        assert [encoder.decode(np.array(ids)) for ids in wanted] == texts
    # Ids that cut a character, as any ids may.
    cut = [r.choices(range(50257), k=20) for _ in range(300)]
    assert [encoder.decode(np.array(ids)) for ids in cut] == library.decode_batch(cut, skip_special_tokens=False)


def test_encoded_documents(spark):
    root = run_folder(spark, "made-up")
    texts = {1: "It's <|endoftext|> " * 900, 2: None, 3: "", 4: "x" * 9000}
    docs = spark.createDataFrame([*texts.items(), (4, texts[4])], "doc_id long, text string")
    docs.selectExpr("*", "1 AS ids").write.parquet(f"{root}/documents.parquet")
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = []
    for doc in (1, 2, 3, 4, 4):
        ids = library.encode(texts[doc] or "", add_special_tokens=False).ids
        wanted.append((doc, len(ids), digest(",".join(map(str, ids))), digest(texts[doc] or "")))
    assert sorted(map(tuple, tree_encoding.encoded_documents(spark, root).collect())) == wanted
    docs.limit(0).write.parquet(f"{root}/none/documents.parquet")
    assert tree_encoding.encoded_documents(spark, f"{root}/none").count() == 0
