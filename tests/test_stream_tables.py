"""Streaming jobs on the sf0.01 tables, run until caught up and checked against SQL."""

import pytest

from quarry.plans import streams, text
from tests.compare import assert_same, duck

CASES = [
    (streams.streaming_word_count, text.WORD_COUNT_SQL),
    (streams.streaming_citation_counts, streams.STREAMING_CITATION_COUNTS_SQL),
    (streams.streaming_index_upsert, streams.STREAMING_INDEX_UPSERT_SQL),
    (streams.windowed_term_counts, streams.WINDOWED_TERM_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql)
