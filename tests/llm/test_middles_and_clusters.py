"""Fill-in-the-middle cuts and exact clustering against plain Python versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopwise.llm import clusters, middles
from loopwise.sources.tables import read_table

MARKERS = ("<P>", "<S>", "<M>")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _cut(key, text):
    text = text or ""
    n, draws = len(text), [int(_sha(f"1:{key}")[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in MARKERS) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(d % (n + 1) for d in draws[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_all_documents_are_cut_and_restored(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        texts = {r["doc_id"]: r["text"] for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}
        found = {r["doc_id"]: tuple(r)[1:] for r in middles.documents_for_filling(spark, folder).collect()}
        assert found == {i: (*_cut(i, text)[:4], _sha(_cut(i, text)[4]), _sha(text or "")) for i, text in texts.items()}


def test_texts_of_all_widths_and_lengths(spark):
    letters = ["a", "é", "漢", "😀", "<", ">", "\n", "\0"]
    chance = np.random.default_rng(1)
    texts = [None, "", "a", "😀", "<P", "x<M>y", "<S", "é" * 255 + "漢" * 300, "z" * 256, "😀" * 2_000_000, *("".join(chance.choice(letters, n)) for n in range(0, 900, 3))]
    rows = [(i, text, "clash", i) for i, text in enumerate(texts)] + [(None, "no id", None, None), (None, "no id", None, None), (2, "same id", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    made = middles.fill_in_middle(docs)
    back = made.withColumn("back", middles.restored(F.col("output"), F.col("form"))).collect()
    want = sorted((i is None, i or 0, *map(str, _cut("" if i is None else i, text)), text or "") for i, text, *_ in rows)
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, *map(str, tuple(r)[1:6]), r["back"]) for r in back) == want
    assert {r["form"] for r in back} == {"plain", "psm", "spm"}
    assert middles.fill_in_middle(docs.limit(0)).count() == 0


def test_index_finds_every_character_and_offset():
    text = "aé漢😀" * 400 + "b" * 700
    index = middles.TextIndex(np.frombuffer(text.encode(), np.uint8))
    starts = np.append(0, np.cumsum([len(c.encode()) for c in text]))
    assert (index.offset_of(np.arange(len(text) + 1)) == starts).all()
    assert (index.characters_before(starts) == np.arange(len(text) + 1)).all()


def _lloyd(rows, k, rounds, scale=1024):
    """Plain version on whole distance tables."""
    ids, x = [i for i, _ in rows], np.array([np.floor(scale * np.array(v, float)) for _, v in rows]).astype(np.int64)
    first = sorted(range(len(x)), key=lambda j: (_sha(f"3:{ids[j]}"), x[j].tolist()))[:k]
    centroids = x[first].copy()
    for turn in range(rounds + 1):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        for j in range(len(centroids)) if turn < rounds else ():
            if (cluster == j).any():
                centroids[j] = x[cluster == j].sum(axis=0) // (cluster == j).sum()
    return cluster, distances.min(axis=1), centroids


def test_embeddings_match_plain_clustering(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = [(i, v) for i, v in read_table(spark, folder, "embeddings").select("vec_id", "embedding").collect()
                if v is not None and len(v) == 64 and all(c is not None and np.isfinite(c) for c in v)]
        cluster, distance, centroids = _lloyd(rows, 8, 10)
        want = {(i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), _sha(",".join(map(str, centroids[c].tolist()))))
                for (i, _), c, d in zip(rows, cluster, distance, strict=True)}
        assert {tuple(r) for r in clusters.clustered_embeddings(spark, folder).collect()} == want


@pytest.mark.parametrize("k", [1, 3, 7])
def test_ties_repeats_and_odd_vectors(spark, k):
    chance = np.random.default_rng(k)
    whole = [[float(c) for c in chance.integers(-2, 3, 4)] for _ in range(60)] + [[1.0, 1.0, 1.0, 1.0]] * 40
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], [1e30, 0.0, 0.0, 0.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(whole + odd)], "vec_id long, embedding array<double>, cluster int")
    found = clusters.cluster_vectors(table, k=k, rounds=4, width=4)
    cluster, distance, centroids = _lloyd(list(enumerate(whole)), k, 4)
    assert [tuple(r) for r in found.vectors.orderBy("vec_id").collect()] == [(i, c, d) for i, (c, d) in enumerate(zip(cluster.tolist(), distance.tolist(), strict=True))]
    assert (found.centroids == centroids).all() and sum(found.inertia) == distance.sum()


def test_no_vectors_and_fewer_than_clusters(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert clusters.cluster_vectors(none).vectors.count() == 0
    two = spark.createDataFrame([(None, [0.5] * 64), (None, [0.5] * 64), (1, [0.25] * 64)], "vec_id long, embedding array<float>")
    assert sorted(r["distance"] for r in clusters.cluster_vectors(two).vectors.collect()) == [0, 0, 0]


def test_bounds_hold_and_spare_distances(spark):
    chance = np.random.default_rng(2)
    centres = chance.normal(0, 10_000, (6, 16))
    x = np.floor(centres[chance.integers(6, size=3000)] + chance.normal(0, 100, (3000, 16))).astype(np.int64)
    pivots, found = clusters.Pivots(np.floor(centres).astype(np.int64)), np.floor(centres + 40).astype(np.int64)
    bounds = pivots.lower_bounds(pivots.distances(x), pivots.distances(found))
    real = np.sqrt(((x[:, None] - found) ** 2).sum(axis=2))
    assert (bounds <= real).all()
    cluster, distance, measured = clusters.nearest(x, pivots.distances(x), found, pivots)
    assert (cluster == real.argmin(axis=1)).all() and measured < 0.3 * x.shape[0] * len(found)
