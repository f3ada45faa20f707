"""Clusters of vectors whose width follows the data, against a plain version of the rounds."""

import json
import os
from collections import Counter

import numpy as np
import pytest

from quarry.__main__ import main
from quarry.operators import clustering as km
from quarry.operators.vectors import share_vectors
from quarry.plans import patents
from quarry.session import scratch_path
from quarry.sources.store import RoundStore
from tests.compare import duck


def nearest(vectors, centers):
    dist = np.array([[round(float(np.sqrt(((v - c) ** 2).sum())), 9) for c in centers.values()] for v in vectors])
    return np.array(list(centers))[dist.argmin(axis=1)]


def plain_kmeans(vectors, centers, rounds):
    for _ in range(rounds):
        ids = nearest(vectors, centers)
        centers = {c: vectors[ids == c].mean(axis=0) for c in sorted(set(ids))}
    return nearest(vectors, centers)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_portfolios_match_plain_rounds(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duck(data_dir).execute("SELECT DISTINCT patent_id, assignee_id, category FROM patents").fetchall()
    categories = sorted({c for *_, c in rows})
    owned = Counter((a, c) for _, a, c in rows if a is not None)
    totals = Counter(a for _, a, _ in rows if a is not None)
    owners = sorted(totals, key=lambda a: (-totals[a], a))
    vectors = np.array([[owned[a, c] / totals[a] for c in categories] for a in owners])
    ids = plain_kmeans(vectors, {i + 1: v for i, v in enumerate(vectors[:5])}, 20)
    got = patents.assignee_portfolio_clusters(spark, data_dir).collect()
    assert sorted(map(tuple, got)) == sorted((a, totals[a], i) for a, i in zip(owners, ids.tolist()))


def test_rows_without_owner_or_category(spark):
    df = spark.createDataFrame([(1, "b"), (1, "b"), (1, None), (2, "a"), (None, "c"), (3, None)], "o int, c string")
    got = {r[0]: (r[1], r[2]) for r in share_vectors(df, "o", "c").collect()}
    assert got == {1: (3, [0.0, 2 / 3, 0.0]), 2: (1, [1.0, 0.0, 0.0]), 3: (1, [0.0, 0.0, 0.0])}
    assert share_vectors(df.limit(0), "o", "c").count() == 0


def test_wide_vectors_resume_and_other_vectors_are_refused(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(60, 300)) + 3 * np.eye(3, 300)[np.arange(60) % 3]
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id int, features array<double>")
    path, start = scratch_path(spark, "wide-test"), km.first_rows_as_centers(points, 4)
    km.kmeans_any_width(points, start, 2, RoundStore(spark, path))
    centers = km.kmeans_any_width(points, start, 5, RoundStore(spark, path))
    got = dict(km.assign_any_width(points, centers).select("vec_id", "cluster_id").collect())
    assert list(map(got.get, range(60))) == plain_kmeans(data, {i + 1: v for i, v in enumerate(data[:4])}, 5).tolist()
    with pytest.raises(ValueError):
        km.kmeans_any_width(points.where("vec_id < 50"), start, 5, RoundStore(spark, path))


def test_command_line_takes_any_columns(spark, tmp_path, capsys):
    rows = [(1, [0.0, 0.0, 1.0]), (2, [9.0, 9.0, 9.0]), (3, [0.0, 1.0, 1.0]), (4, [1.0]), (5, None), (6, [8.0, None, 9.0])]
    spark.createDataFrame(rows, "k int, v array<double>").write.parquet(str(tmp_path / "in"))
    main(["kmeans-any-width", "2", "3", *(str(tmp_path / p) for p in ("in", "out", "centers", "state")),
          "--id-col", "k", "--features", "v"])
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["result"] == {"skipped": 3}
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "out")).collect()) == ["1\t1", "2\t2", "3\t1"]
    assert {r["cluster_id"]: r["center"] for r in spark.read.parquet(str(tmp_path / "centers")).collect()} == {
        1: [0.0, 0.5, 1.0], 2: [9.0, 9.0, 9.0]}
