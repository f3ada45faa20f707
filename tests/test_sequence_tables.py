"""Sequence counting jobs on the sf0.01 tables, checked against SQL."""

import pytest

from quarry.plans import sequences
from tests.compare import assert_same, duck

CASES = [
    (sequences.event_sequences, sequences.EVENT_SEQUENCES_SQL),
    (sequences.hmm_supervised_fit, sequences.HMM_SUPERVISED_FIT_SQL),
    (sequences.hmm_per_sequence_fit, sequences.HMM_PER_SEQUENCE_FIT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql)
