"""Compare each deterministic query with its brute-force reference on the edge-case tables."""

import pytest

from moodmill.queries.catalog import QUERIES
from tests.brute_force import loads, models, reports, streams, text
from tests.compare import assert_rows_equal, collect_rows

BRUTE_FORCE_QUERIES = {
    name: getattr(module, name)
    for module in (streams, models, loads, reports, text)
    for name in QUERIES
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def results(spark, odd_folder, in_background):
    return in_background(lambda name: collect_rows(QUERIES[name](spark, odd_folder)))


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(name, results, odd):
    expected = list(BRUTE_FORCE_QUERIES[name](odd))
    assert expected, "the odd tables should give every query something to do"
    assert_rows_equal(results[name].result(), expected)
