"""Embeddings and nearest-neighbour search, checked against NumPy brute
force over vectors built here (with ties, copies and NULL vectors)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicspark.operators import vectors as V

DIM = 6


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(12, DIM))
    vecs = np.concatenate([base + rng.normal(scale=0.2, size=base.shape) for _ in range(10)])
    vecs = np.concatenate([vecs, vecs[:5]])  # exact copies under other ids
    rows = [(i + 1, [float(x) for x in v]) for i, v in enumerate(vecs)]
    rows.append((len(rows) + 1, None))
    df = spark.createDataFrame(rows, "identificador long, embedding array<float>").repartition(4)
    arr = np.array([r[1] for r in rows[:-1]], dtype=np.float32).astype(np.float64)
    return df, arr


def _brute(arr, q, k):
    d = np.sqrt(((arr - q) ** 2).sum(axis=1))
    order = sorted(range(len(arr)), key=lambda i: (round(d[i], 9), i + 1))
    return [i + 1 for i in order[:k]]


def test_codepoint_embedding_is_unit_length_and_deterministic(spark):
    df = spark.createDataFrame([("Suministro de software",), ("",), (None,), ("ñandú €",)], "t string")
    a = V.embed_codepoints(df, F.col("t"), 16).collect()
    b = V.embed_codepoints(df, F.col("t"), 16).collect()
    assert [r["embedding"] for r in a] == [r["embedding"] for r in b]
    for r in a:
        v = np.array(r["embedding"])
        assert len(v) == 16
        n = np.linalg.norm(v)
        assert n == pytest.approx(1.0, abs=1e-5) or n == 0.0
    assert V.vector_metadata(V.embed_codepoints(df, F.col("t"), 16)) == {"encoder": "codepoint", "dim": 16}


def test_knn_exact_matches_brute_force(spark, corpus):
    df, arr = corpus
    q = arr[3] + 0.01
    got = V.knn_exact(df, F.array(*[F.lit(float(x)) for x in q]), k=7).collect()
    assert [r["identificador"] for r in got] == _brute(arr, q, 7)


def _requests(spark, arr, n=9):
    rng = np.random.default_rng(11)
    qs = [(i, [float(x) for x in arr[rng.integers(len(arr))] + rng.normal(scale=0.3, size=DIM)], 3 + i % 3)
          for i in range(n)]
    return qs, spark.createDataFrame(qs, "request_id int, query array<double>, k int")


@pytest.mark.parametrize("block_rows", [50_000, 3])
def test_batch_exact_search_matches_brute_force(spark, corpus, block_rows):
    # block_rows=3 splits every list into many hash blocks.
    df, arr = corpus
    centroids, assigned = V.ivf_build(df, lists=6, seed=1)
    qs, req = _requests(spark, arr)
    got = V.knn_batch(req, assigned, centroids, probes=None, block_rows=block_rows).collect()
    by_req = {}
    for r in sorted(got, key=lambda r: (r["request_id"], r["rank"])):
        by_req.setdefault(r["request_id"], []).append(r["identificador"])
    for rid, q, k in qs:
        assert by_req[rid] == _brute(arr, np.array(q), k)


def test_blocked_approximate_search_equals_unblocked(spark, corpus):
    df, arr = corpus
    centroids, assigned = V.ivf_build(df, lists=4, seed=5)
    _, req = _requests(spark, arr, 12)
    cols = ["request_id", "rank", "identificador", "distance"]
    whole = V.knn_batch(req, assigned, centroids, probes=2).select(*cols)
    split = V.knn_batch(req, assigned, centroids, probes=2, block_rows=2).select(*cols)
    assert sorted(whole.collect()) == sorted(split.collect())


def test_ivf_lists_hold_every_vector_at_its_nearest_centroid(spark, corpus):
    df, arr = corpus
    centroids, assigned = V.ivf_build(df, lists=5, seed=3)
    assert assigned.count() == len(arr)
    cents = {r["list_id"]: np.array(r["centroid"]) for r in centroids.collect()}
    for r in assigned.collect():
        v = np.array(r["embedding"], dtype=np.float64)
        best = min(cents, key=lambda c: (np.linalg.norm(v - cents[c]), c))
        assert np.linalg.norm(v - cents[r["list_id"]]) <= np.linalg.norm(v - cents[best]) + 1e-9


def test_ivf_centroids_are_means_and_odd_corpora_are_indexed(spark, corpus):
    df, arr = corpus
    centroids, assigned = V.ivf_build(df, lists=5, seed=3)
    members = {}
    for r in assigned.collect():
        members.setdefault(r["list_id"], []).append(r["embedding"])
    for r in centroids.collect():
        assert np.allclose(r["centroid"], np.mean(members[r["list_id"]], axis=0), rtol=1e-6, atol=1e-9)
    same = df.where("identificador = 1").union(df.where("identificador = 1"))
    assert [r["list_id"] for r in V.ivf_build(same, lists=5)[1].collect()] == [0, 0]
    centroids, assigned = V.ivf_build(df.where("embedding is null"), lists=5)
    assert centroids.count() == assigned.count() == 0
    _, req = _requests(spark, arr, 2)
    assert V.knn_batch(req, assigned, centroids, probes=None).count() == 0


def test_ivf_probing_all_lists_is_exact_and_one_list_has_good_recall(spark, corpus):
    df, arr = corpus
    centroids, assigned = V.ivf_build(df, lists=4, seed=5)
    qs, req = _requests(spark, arr, 12)
    full = V.knn_batch(req, assigned, centroids, probes=4).collect()
    one = V.knn_batch(req, assigned, centroids, probes=1).collect()
    hits = total = 0
    for rid, q, k in qs:
        truth = _brute(arr, np.array(q), k)
        assert [r["identificador"] for r in sorted(full, key=lambda r: r["rank"]) if r["request_id"] == rid] == truth
        approx = {r["identificador"] for r in one if r["request_id"] == rid}
        hits += len(approx & set(truth))
        total += k
    assert hits / total >= 0.7


def test_similar_pairs_match_brute_force(spark, corpus):
    df, arr = corpus
    threshold = 0.35
    got = {(r["id_a"], r["id_b"]) for r in V.similar_pairs(df, threshold).collect()}
    exp = {(i + 1, j + 1) for i in range(len(arr)) for j in range(i + 1, len(arr))
           if np.linalg.norm(arr[i] - arr[j]) <= threshold}
    assert got == exp
    assert (1, len(arr) - 4) in got


def test_align_embedding_column_resets_only_on_dimension_change(spark, corpus):
    df, _ = corpus
    tagged = V.with_vector_metadata(df, "embedding", "codepoint", DIM)
    assert V.align_embedding_column(tagged, DIM) is tagged
    reset = V.align_embedding_column(tagged, DIM + 2)
    assert reset.where(F.col("embedding").isNotNull()).count() == 0
    assert V.vector_metadata(reset)["dim"] == DIM + 2
    added = V.align_embedding_column(df.drop("embedding"), 8)
    assert "embedding" in added.columns


def test_block_search_matches_brute_force(spark, corpus, monkeypatch):
    monkeypatch.setattr(V, "CORPUS_BLOCK", 7)
    monkeypatch.setattr(V, "REQUEST_BLOCK", 4)
    df, arr = corpus
    qs = [(i, [float(x) for x in arr[i * 9]], k) for i, k in enumerate((3, 500, 0, 7, 1, 5))]
    req = spark.createDataFrame(qs, "request_id int, query array<float>, k int")
    got = sorted(V.knn_blocks(req, df, DIM).collect())
    for rid, q, k in qs:
        assert [r["identificador"] for r in got if r["request_id"] == rid] == _brute(arr, np.float32(q).astype(float), k)


def test_character_encoder_counts_code_points():
    got = V.character_encoder(384)(["aab", "", chr(384 + 97)])
    assert got.shape == (3, 384) and got[0, 97] == 2 and got[0, 98] == 1 and got[1].sum() == 0 and got[2, 97] == 1
    assert V.character_encoder(8)([]).shape == (0, 8)


def test_another_encoder_is_rejected(spark, corpus):
    tagged = V.with_vector_metadata(corpus[0], "embedding", "one", DIM)
    V.require_encoder(tagged, "one", DIM)
    for name, dim in (("other", DIM), ("one", DIM + 1)):
        with pytest.raises(ValueError):
            V.require_encoder(tagged, name, dim)


def test_compressed_index_takes_later_rows(spark, tmp_path):
    """Clustered vectors made for the test; half arrive after the training."""
    from civicspark.operators.compressed_vectors import CompressedIndex

    draw = np.random.default_rng(0)
    points = (draw.normal(size=(20, 16))[draw.integers(0, 20, 900)] + draw.normal(size=(900, 16)) * 0.2).astype("f4")
    rows = spark.createDataFrame([(f"r{i}", i if i % 9 else None, p.tolist()) for i, p in enumerate(points)] + [("none", 1, None)],
                                 "row_key string, id bigint, embedding array<float>")
    first, root = F.col("row_key") < "r5", str(tmp_path / "index")
    index = CompressedIndex(spark, root)
    index.train(rows.where(first))
    index.insert("first", rows.where(first))
    index = CompressedIndex(spark, root)
    for _ in range(2):
        index.insert("later", rows.where(~first))
    assert index.rows.read().count() == 900
    ks = {i: [5, 0, 1, 900, 2000][i % 5] for i in range(20)}
    asked = spark.createDataFrame([(i, points[i * 7].tolist(), k) for i, k in ks.items()], "request_id bigint, query array<float>, k int")
    got = index.search(asked).toPandas()
    hits = total = 0
    for i, k in ks.items():
        own = got[got.request_id == i].sort_values("rank")
        away = np.sort(np.sqrt(((points.astype(float) - points[i * 7]) ** 2).sum(axis=1)))
        assert own["rank"].tolist() == list(range(1, min(k, 900) + 1)) and own.distance.is_monotonic_increasing
        hits, total = hits + (own.distance <= away[:k].max(initial=0) + 1e-9).sum(), total + len(own)
    assert hits >= 0.95 * total


def test_large_lists_are_searched_in_several_tasks(spark, tmp_path, monkeypatch):
    """Vectors made for the test, all of them in few lists."""
    from civicspark.operators import compressed_vectors

    points = np.random.default_rng(1).normal(size=(300, 8)).astype("f4")
    rows = spark.createDataFrame([(f"r{i}", i, p.tolist()) for i, p in enumerate(points)], "row_key string, id bigint, embedding array<float>")
    monkeypatch.setattr(compressed_vectors, "LISTS", 2)
    index = compressed_vectors.CompressedIndex(spark, str(tmp_path / "index"))
    index.train(rows)
    index.insert("all", rows)
    asked = spark.createDataFrame([(i, points[i].tolist(), 3) for i in range(40)], "request_id bigint, query array<float>, k int")
    whole = sorted(map(tuple, index.search(asked, probes=2).collect()))
    for name, size in {"ROW_BLOCK": 20, "ROW_BLOCKS": 2, "REQUEST_BLOCK": 4, "REQUEST_BLOCKS": 2}.items():
        monkeypatch.setattr(compressed_vectors, name, size)
    met = index._meetings(asked.select("request_id", "k", "query"), 2, 12).select("list_id", F.spark_partition_id().alias("task")).distinct()
    assert all(row["count"] > 2 for row in met.groupBy("list_id").count().collect())
    assert whole == sorted(map(tuple, index.search(asked, probes=2).collect())) and len(whole) == 120


def test_documents_join_the_table_that_is_named(spark, data_dir, tmp_path):
    from civicspark.plans import vectors

    source, table = f"{data_dir}/odd", str(tmp_path / "tenders")
    before = vectors.embed_tender_corpus(spark, source, out=table).count()
    for times in (1, 2):
        added = vectors.ingest_documents(spark, source, table=table).count()
        assert added and spark.read.parquet(table).count() == before + times * added
    with pytest.raises(ValueError):
        vectors.ingest_documents(spark, source, dim=64, table=table)


def test_equal_vectors_are_compared_once(spark, corpus):
    """Copies of a few vectors, made for the test: pairs join rows, not vectors."""
    df, arr = corpus
    few = df.where("identificador <= 4").crossJoin(spark.range(40)).select(
        (F.col("id") * 1000 + F.col("identificador")).alias("identificador"), "embedding")
    got = V.similar_pairs(few, 1e-6).collect()
    assert len(got) == 4 * 40 * 39 // 2 and all(r.distance == 0 and r.id_a % 1000 == r.id_b % 1000 and r.id_a < r.id_b for r in got)


def test_groups_hold_a_bounded_number_of_vectors(spark, corpus, monkeypatch):
    df, arr = corpus
    sizes, compare = spark.sparkContext.accumulator(0), V._nearest_in_groups

    def counted(queries, rows, keys, *names):
        for side, most in ((queries, 4), (rows, 7)):
            assert side.groupBy(*keys).count().agg(F.max("count")).first()[0] <= most + 4
            sizes.add(1)
        return compare(queries, rows, keys, *names)

    monkeypatch.setattr(V, "CORPUS_BLOCK", 7)
    monkeypatch.setattr(V, "REQUEST_BLOCK", 4)
    monkeypatch.setattr(V, "_nearest_in_groups", counted)
    asked = spark.createDataFrame([(i, arr[i].tolist(), 2) for i in range(20)], "request_id int, query array<float>, k int")
    assert V.knn_blocks(asked, df, DIM).count() == 40 and sizes.value == 2


def test_close_vectors_meet_once_in_blocks_of_any_size(spark, monkeypatch):
    # Points spread alike along all axes, with near copies of every tenth.
    rng = np.random.default_rng(4)
    x = rng.normal(0, 0.03, (120, 16))
    x = np.concatenate([x, x[::10] + 0.005])
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "_v bigint, _x array<double>")
    close = {(i, j) for i in range(len(x)) for j in range(i + 1, len(x)) if np.linalg.norm(x[i] - x[j]) <= 0.05}
    assert len(close) >= 12
    for block, values in ((1000, 1 << 22), (20, 64)):
        monkeypatch.setattr(V, "PAIR_BLOCK", block)
        monkeypatch.setattr(V, "_MATRIX_VALUES", values)
        found = [tuple(sorted(pair)) for pair in V._close_vectors(points, 0.05).collect()]
        assert len(found) == len(close) and set(found) == close


def test_index_training_rarely_reads_all_vectors_and_settles(spark, monkeypatch):
    # Points without clusters, whose lists take many small steps to settle.
    x = np.random.default_rng(2).random((1500, 2)).astype(np.float32).astype(np.float64)
    points = spark.createDataFrame([(v.tolist(), 1.0) for v in x], "embedding array<float>, weight double").coalesce(1)
    passes, read = [], V._nearest_members
    monkeypatch.setattr(V, "BORDER_VECTORS", 500)
    monkeypatch.setattr(V, "_nearest_members", lambda *given: passes.append(1) or read(*given))
    got = V._settled(V._packed_points(points, "embedding").checkpoint(), {i: x[i] for i in range(12)})

    centers, steps = x[:12], 0
    while True:
        nearest = ((x[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([x[nearest == i].mean(axis=0) for i in range(12)])
        if np.allclose(means, centers, rtol=0, atol=1e-12):
            break
        centers, steps = means, steps + 1
    assert np.allclose([got[i] for i in range(12)], centers) and len(passes) < steps / 2
