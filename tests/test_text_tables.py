"""Text jobs on the sf0.01 tables, checked against the SQL statements beside them."""

import pytest

from quarry.plans import text as plans
from tests.compare import assert_same, duck

CASES = [
    (plans.word_count, plans.WORD_COUNT_SQL),
    (plans.field_count, plans.FIELD_COUNT_SQL),
    (plans.file_lines, plans.FILE_LINES_SQL),
    (plans.line_offsets, plans.LINE_OFFSETS_SQL),
    (plans.document_terms, plans.DOCUMENT_TERMS_SQL),
    (plans.term_frequencies, plans.TERM_FREQUENCIES_SQL),
    (plans.inverted_index, plans.INVERTED_INDEX_SQL),
    (plans.inverted_index_export, plans.INVERTED_INDEX_EXPORT_SQL),
    (plans.positional_index, plans.POSITIONAL_INDEX_SQL),
    (plans.word_cooccurrence, plans.WORD_COOCCURRENCE_SQL),
    (plans.latest_file_versions, plans.LATEST_FILE_VERSIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql)
