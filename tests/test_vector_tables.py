"""Vector and matrix jobs on the sf0.01 tables, checked against the SQL beside them."""

import pytest

from quarry.plans import matrices, vectors
from tests.compare import assert_same, duck

CASES = [
    (vectors.vector_validation, vectors.VECTOR_VALIDATION_SQL),
    (vectors.weighted_vector_mean, vectors.WEIGHTED_VECTOR_MEAN_SQL),
    (vectors.assign_clusters, vectors.ASSIGN_CLUSTERS_SQL),
    (vectors.kmeans_step, vectors.KMEANS_STEP_SQL),
    (vectors.update_clusters, vectors.UPDATE_CLUSTERS_SQL),
    (vectors.nearest_neighbors, vectors.NEAREST_NEIGHBORS_SQL),
    (vectors.knn_classify, vectors.KNN_CLASSIFY_SQL),
    (matrices.matrix_multiply, matrices.MATRIX_MULTIPLY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql)
