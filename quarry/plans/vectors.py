"""Vector jobs over ``vectors``: validation, means, k-means, nearest neighbours, random tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering as km
from quarry.operators import knn
from quarry.operators import vectors as vec
from quarry.operators.similar import pairs_within
from quarry.session import scratch_path
from quarry.sources.files import write_lines
from quarry.sources.store import RoundStore
from quarry.sources.tables import SCHEMAS, read_table

DIM = 8


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vectors")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.valid_points(_vectors(spark, data_dir), DIM)


_VALID_SQL = """
valid AS (SELECT vec_id, features, label FROM vectors
          WHERE features IS NOT NULL AND len(features) = 8
            AND list_count(features) = 8)
"""


def vector_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector row with ``valid`` and the first failed check as ``reason``."""
    return vec.validate_vectors(_vectors(spark, data_dir), DIM).select("vec_id", "valid", "reason")


VECTOR_VALIDATION_SQL = """
SELECT vec_id,
       features IS NOT NULL AND len(features) = 8 AND list_count(features) = 8 AS valid,
       CASE WHEN features IS NULL THEN 'null_features'
            WHEN len(features) <> 8 THEN 'wrong_length'
            WHEN list_count(features) < len(features) THEN 'null_element' END AS reason
FROM vectors
"""


def run_vector_validation(spark: SparkSession, input_path: str, points_path: str,
                          quarantine_path: str) -> dict[str, int]:
    """Entry point: split vectors into a points table and a quarantine table with reasons."""
    df = vec.validate_vectors(spark.read.schema(SCHEMAS["vectors"]).parquet(input_path), DIM)
    df.filter("valid").drop("valid", "reason").write.mode("overwrite").parquet(points_path)
    df.filter(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(quarantine_path)
    return {"quarantined": spark.read.parquet(quarantine_path).count()}


def weighted_vector_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the element-wise sum and mean of the valid feature vectors."""
    out = vec.weighted_vector_mean(_points(spark, data_dir), ["label"], DIM)
    return out.select("label", "n", "total", "mean")


WEIGHTED_VECTOR_MEAN_SQL = "WITH " + _VALID_SQL + """,
e AS (SELECT label, generate_subscripts(features, 1) AS d, unnest(features) AS x FROM valid),
s AS (SELECT label, d, sum(x) AS t, count(*) AS n FROM e GROUP BY label, d)
SELECT label, CAST(max(n) AS BIGINT) AS n, list(t ORDER BY d) AS total, list(t / n ORDER BY d) AS mean
FROM s GROUP BY label
"""


def _initial(points: DataFrame, k: int) -> km.Centers:
    return km.first_rows_as_centers(points, k)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid point's nearest of the ten initial centres (the ten smallest ids)."""
    pts = _points(spark, data_dir)
    return km.assign(pts, _initial(pts, 10)).select("vec_id", "cluster_id")


_CENTERS_SQL = _VALID_SQL + """,
c0 AS (SELECT CAST(row_number() OVER (ORDER BY vec_id) AS INTEGER) AS cluster_id, features AS center
       FROM valid ORDER BY vec_id LIMIT 10),
d0 AS (SELECT v.vec_id, v.features, c.cluster_id,
              list_sum(list_transform(list_zip(v.features, c.center), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS d2
       FROM valid v, c0 c),
a0 AS (SELECT vec_id, features, arg_min(cluster_id, (d2, cluster_id)) AS cluster_id FROM d0 GROUP BY vec_id, features)
"""

ASSIGN_CLUSTERS_SQL = "WITH " + _CENTERS_SQL + "SELECT vec_id, cluster_id FROM a0"


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Lloyd round from the ten initial centres -> new ``cluster_id, n, center``."""
    pts = _points(spark, data_dir)
    return km.lloyd_step(pts, _initial(pts, 10), DIM)


KMEANS_STEP_SQL = "WITH " + _CENTERS_SQL + """,
e AS (SELECT cluster_id, generate_subscripts(features, 1) AS d, unnest(features) AS x FROM a0),
s AS (SELECT cluster_id, d, avg(x) AS m, count(*) AS n FROM e GROUP BY cluster_id, d)
SELECT cluster_id, CAST(max(n) AS BIGINT) AS n, list(m ORDER BY d) AS center FROM s GROUP BY cluster_id
"""


def kmeans_clustering(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = 20,
                      store_path: str | None = None) -> DataFrame:
    """Twenty Lloyd rounds from the ten smallest-id points; each point's final cluster."""
    pts = _points(spark, data_dir)
    store = RoundStore(spark, store_path or scratch_path(spark, "kmeans"), fresh=store_path is None)
    centers = km.kmeans(pts, _initial(pts, k), rounds, DIM, store)
    return km.assign(pts, centers).select("vec_id", "cluster_id")


def kmeans_seeded_clustering(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = 20,
                             seed: int = 42, store_path: str | None = None) -> DataFrame:
    """Twenty Lloyd rounds from ten seeded random centres; each point's final cluster."""
    pts = _points(spark, data_dir)
    init = km.centers_of(km.seed_centers(pts, k, seed))
    store = RoundStore(spark, store_path or scratch_path(spark, "kmeans-seeded"), fresh=store_path is None)
    centers = km.kmeans(pts, init, rounds, DIM, store)
    return km.assign(pts, centers).select("vec_id", "cluster_id")


def run_kmeans(spark: SparkSession, k: int, rounds: int, input_path: str, output_path: str,
               store_path: str) -> dict[str, int]:
    """Entry point: cluster valid vectors and write ``x1,...,x8<TAB>cluster_id`` lines.

    Invalid rows are skipped and counted; centres are saved after every round
    under ``store_path`` and a rerun resumes from the last saved round.
    """
    df = vec.validate_vectors(spark.read.schema(SCHEMAS["vectors"]).parquet(input_path), DIM)
    invalid = df.filter(~F.col("valid")).count()
    pts = df.filter("valid").drop("valid", "reason")
    centers = km.kmeans(pts, _initial(pts, k), rounds, DIM, RoundStore(spark, store_path))
    out = km.assign(pts, centers)
    line = F.concat(F.array_join(F.col("features").cast("array<string>"), ","), F.lit("\t"),
                    F.col("cluster_id").cast("string"))
    write_lines(out.select(line), output_path)
    return {"invalid": invalid}


def run_kmeans_any_width(spark: SparkSession, k: int, rounds: int, input_path: str, output_path: str,
                         centers_path: str, store_path: str, id_col: str | None = None,
                         features: str | None = None) -> dict[str, int]:
    """Entry point: cluster vectors of any one width, write ``id<TAB>cluster_id`` lines and the final centres.

    The first usable vectors by id are the first centres, and the first of them sets the width. Vectors
    that are null, empty, of another width or with a null element are skipped and counted. Rounds are
    saved under ``store_path`` and a rerun continues after the last one.
    """
    id_col, features = id_col or "vec_id", features or "features"
    df = spark.read.parquet(input_path).select(id_col, F.col(features).cast("array<double>").alias("features"))
    whole = df.where("size(features) > 0 and not exists(features, x -> x is null)")
    first = whole.orderBy(id_col).select(F.size("features")).first()
    pts = vec.valid_points(df, first[0] if first else 1)
    store = RoundStore(spark, store_path)
    centers = km.kmeans_any_width(pts, km.first_rows_as_centers(pts, k, id_col), rounds, store)
    km.saved_centers(store, rounds).write.mode("overwrite").parquet(centers_path)
    write_lines(km.assign_any_width(pts, centers).select(F.concat_ws("\t", F.col(id_col), "cluster_id")),
                output_path)
    return {"skipped": df.count() - pts.count()}


def kmeans_seed_centers(spark: SparkSession, data_dir: str, k: int = 10,
                        seed: int = 42) -> DataFrame:
    """``k`` valid points chosen uniformly and reproducibly from ``seed`` as initial centres."""
    return km.seed_centers(_points(spark, data_dir), k, seed)


def update_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the unlabelled points into the per-label running-mean clusters."""
    pts = _points(spark, data_dir)
    base = vec.weighted_vector_mean(pts.filter(F.col("label") >= 0), ["label"], DIM)
    clusters = base.select(F.col("label").alias("cluster_id"), "n", F.col("mean").alias("center"))
    return km.update_clusters(clusters, pts.filter(F.col("label") == -1), DIM)


UPDATE_CLUSTERS_SQL = "WITH " + _VALID_SQL + """,
e AS (SELECT label, generate_subscripts(features, 1) AS d, unnest(features) AS x FROM valid WHERE label >= 0),
s AS (SELECT label, d, sum(x) / count(*) AS m, count(*) AS n FROM e GROUP BY label, d),
c AS (SELECT label AS cluster_id, max(n) AS n0, list(m ORDER BY d) AS center FROM s GROUP BY label),
q AS (SELECT v.vec_id, v.features, c.cluster_id,
             list_sum(list_transform(list_zip(v.features, c.center), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS d2
      FROM valid v, c WHERE v.label = -1),
a AS (SELECT vec_id, features, arg_min(cluster_id, (d2, cluster_id)) AS cluster_id FROM q GROUP BY vec_id, features),
ae AS (SELECT cluster_id, generate_subscripts(features, 1) AS d, unnest(features) AS x FROM a),
add AS (SELECT cluster_id, d, sum(x) AS s, count(*) AS m FROM ae GROUP BY cluster_id, d),
ce AS (SELECT cluster_id, n0, generate_subscripts(center, 1) AS d, unnest(center) AS cx FROM c)
SELECT ce.cluster_id, CAST(ce.n0 + coalesce(max(add.m), 0) AS BIGINT) AS n,
       list((ce.n0 * ce.cx + coalesce(add.s, 0)) / (ce.n0 + coalesce(add.m, 0)) ORDER BY ce.d) AS center
FROM ce LEFT JOIN add ON add.cluster_id = ce.cluster_id AND add.d = ce.d
GROUP BY ce.cluster_id, ce.n0
"""


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster squared error for k in 2, 3, 4, 10 after 10 and 20 rounds."""
    return km.cost_by_k(_points(spark, data_dir), [2, 3, 4, 10], [10, 20], DIM)


def _knn_inputs(spark: SparkSession, data_dir: str):
    pts = _points(spark, data_dir)
    queries = pts.filter(F.col("label") == -1).select(F.col("vec_id").alias("qid"), "features")
    train = pts.filter(F.col("label") >= 0).select(F.col("vec_id").alias("tid"), "features", "label")
    return queries, train


def nearest_neighbors(spark: SparkSession, data_dir: str, k: int = 5,
                      store_path: str | None = None) -> DataFrame:
    """Exact five nearest labelled points of every point to predict."""
    queries, train = _knn_inputs(spark, data_dir)
    store = RoundStore(spark, store_path or scratch_path(spark, "knn"), fresh=store_path is None)
    nn = knn.nearest_neighbors(queries, train, k, store)
    return nn.select(F.col("qid").alias("vec_id"), "rank", F.col("tid").alias("train_id"),
                     "label", "dist")


NEAREST_NEIGHBORS_SQL = "WITH " + _VALID_SQL + """,
d AS (SELECT q.vec_id, t.vec_id AS train_id, t.label,
             sqrt(list_sum(list_transform(list_zip(q.features, t.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS dist
      FROM valid q, valid t WHERE q.label = -1 AND t.label >= 0),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY dist, train_id) AS rank FROM d)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, train_id, label, dist FROM r WHERE rank <= 5
"""


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5,
                 store_path: str | None = None) -> DataFrame:
    """Label of every point to predict by majority vote of its five nearest labelled points."""
    queries, train = _knn_inputs(spark, data_dir)
    store = RoundStore(spark, store_path or scratch_path(spark, "knn"), fresh=store_path is None)
    votes = knn.majority_vote(knn.nearest_neighbors(queries, train, k, store))
    return votes.select(F.col("qid").alias("vec_id"), "label")


KNN_CLASSIFY_SQL = "WITH nn AS (" + NEAREST_NEIGHBORS_SQL + """),
v AS (SELECT vec_id, label, count(*) AS c FROM nn GROUP BY vec_id, label)
SELECT vec_id, arg_min(label, (-c, label)) AS label FROM v GROUP BY vec_id
"""


def run_knn_classify(spark: SparkSession, test_path: str, output_path: str, train_path: str,
                     k: int, store_path: str) -> dict[str, int]:
    """Entry point: predict the test vectors from the training vectors, write ``vec_id<TAB>label``."""
    def load(path):
        return vec.validate_vectors(spark.read.schema(SCHEMAS["vectors"]).parquet(path), DIM)
    test, train = load(test_path), load(train_path)
    invalid = test.filter(~F.col("valid")).count() + train.filter(~F.col("valid")).count()
    q = test.filter("valid").select(F.col("vec_id").alias("qid"), "features")
    t = train.filter("valid").filter(F.col("label") >= 0).select(
        F.col("vec_id").alias("tid"), "features", "label")
    votes = knn.majority_vote(knn.nearest_neighbors(q, t, k, RoundStore(spark, store_path)))
    write_lines(votes.select(F.concat_ws("\t", F.col("qid").cast("string"),
                                         F.col("label").cast("string"))), output_path)
    return {"invalid": invalid}


def approx_nearest_neighbors(spark: SparkSession, data_dir: str, k: int = 5,
                             store_path: str | None = None) -> DataFrame:
    """Five near labelled neighbours of every point to predict, searched until those missed can only be far ones."""
    queries, train = _knn_inputs(spark, data_dir)
    store = RoundStore(spark, store_path or scratch_path(spark, "ann"), fresh=store_path is None)
    nn = knn.nearest_neighbors(queries, train, k, store, exact=False)
    return nn.select(F.col("qid").alias("vec_id"), "rank", F.col("tid").alias("train_id"), "dist")


def vectors_within_radius(spark: SparkSession, data_dir: str, radius: float = 10.0) -> DataFrame:
    """All pairs of valid vectors at most ``radius`` apart, with their distance."""
    return pairs_within(_vectors(spark, data_dir), "vec_id", "features", DIM, radius)


VECTORS_WITHIN_RADIUS_SQL = """
WITH v AS (SELECT vec_id, features AS f FROM vectors WHERE len(features) = 8 AND list_count(features) = 8
           AND len(list_filter(features, lambda x: isfinite(x))) = 8),
d AS (SELECT a.vec_id AS a, b.vec_id AS b, list_distance(a.f, b.f) AS dist
      FROM v a JOIN v b ON a.vec_id < b.vec_id)
SELECT * FROM d WHERE round(dist, 9) <= 10
"""


def run_vectors_within_radius(spark: SparkSession, input_path: str, output_path: str, dim: int,
                              radius: str) -> None:
    """Entry point: write ``a<TAB>b<TAB>distance`` lines for vectors of ``dim`` elements."""
    pairs = pairs_within(spark.read.parquet(input_path), "vec_id", "features", dim, float(radius))
    write_lines(pairs.select(F.concat_ws("\t", "a", "b", "dist")), output_path)


def random_vectors(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """A stand-in table with one random 8-vector of values round(5u) per vectors row."""
    return vec.random_vectors(_vectors(spark, data_dir).select("vec_id"), DIM, seed)
