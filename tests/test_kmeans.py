"""k-means jobs on the sf0.01 vectors against a plain NumPy Lloyd implementation."""

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import clustering as km
from quarry.operators.vectors import valid_points
from quarry.plans import vectors
from quarry.sources.tables import read_table


def numpy_points(spark, data_dir):
    rows = valid_points(read_table(spark, data_dir, "vectors"), 8).orderBy("vec_id").collect()
    return np.array([r["vec_id"] for r in rows]), np.array([r["features"] for r in rows], dtype=float)


def lloyd(X, centers, rounds):
    ids = np.arange(1, len(centers) + 1)
    C = np.array(centers, dtype=float)
    for _ in range(rounds):
        d = ((X[:, None, :] - C[None]) ** 2).sum(-1)
        a = d.argmin(1)
        keep = [c for c in range(len(C)) if (a == c).any()]
        C = np.array([X[a == c].mean(0) for c in keep])
        ids = ids[keep]
    d = ((X[:, None, :] - C[None]) ** 2).sum(-1)
    return ids, C, d


def test_kmeans_clustering_matches_numpy(spark, sf01):
    vid, X = numpy_points(spark, sf01)
    ids, C, d = lloyd(X, X[:10], 20)
    want = dict(zip(vid.tolist(), ids[d.argmin(1)].tolist()))
    got = {r["vec_id"]: r["cluster_id"] for r in vectors.kmeans_clustering(spark, sf01).collect()}
    agree = sum(got[v] == c for v, c in want.items()) / len(want)
    assert agree > 0.999


def test_cost_by_k_matches_numpy(spark, sf01):
    _, X = numpy_points(spark, sf01)
    got = {(r["k"], r["rounds"]): (r["clusters"], r["cost"]) for r in vectors.kmeans_cost_by_k(spark, sf01).collect()}
    for k in (2, 3, 4, 10):
        for rounds in (10, 20):
            ids, C, d = lloyd(X, X[:k], rounds)
            a = d.argmin(1)
            clusters, cost = len(set(a.tolist())), float(d[np.arange(len(X)), a].sum())
            assert got[(k, rounds)][0] == clusters
            assert got[(k, rounds)][1] == pytest.approx(cost, rel=1e-9)


def test_assignment_is_the_same_for_many_centres(spark, sf01, monkeypatch):
    from quarry.functions import vectors as vf
    from quarry.operators import clustering as km
    pts = valid_points(read_table(spark, sf01, "vectors"), 8)
    centers = km.first_rows_as_centers(pts, 40)
    small = {r["vec_id"]: r["cluster_id"] for r in km.assign(pts, centers).collect()}
    monkeypatch.setattr(vf, "UNROLL_LIMIT", 10)
    large = {r["vec_id"]: r["cluster_id"] for r in km.assign(pts, centers).collect()}
    assert small == large


def test_a_task_sends_one_row_per_cluster():
    nan = float("nan")
    points = pa.array([[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [nan, 1.0]])
    batch = pa.RecordBatch.from_arrays([points], ["features"])
    state = {2: [(1, [0.0, 0.0]), (2, [2.0, 0.0])], 3: [(1, [nan, 0.0]), (2, [1.0, 0.0]), (3, [9.0, 9.0])]}
    [sums] = km._cluster_sums(state, 2)(iter([batch, batch]))
    got = {(r["k"], r["cluster_id"]): (r["n"], r["cost"]) for r in sums.to_pylist()}
    assert {c: n for c, (n, _) in got.items()} == {(2, 1): 6, (2, 2): 2, (3, 1): 2, (3, 2): 6}
    assert got[2, 2][1] == 0 and got[3, 2][1] == 4
