"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from itertools import zip_longest


def collect_rows(df):
    """Collect a DataFrame's rows as tuples with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _order(row):
    keys = (
        value for value in row if not isinstance(value, float) and value is not None
    )
    return [
        str(value.timestamp() if hasattr(value, "timestamp") else value)
        for value in keys
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return expected == actual


def assert_rows_equal(actual, expected):
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_order
    )
    expected = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip_longest(actual, expected, fillvalue=()):
        if len(row) != len(expected_row) or not all(
            map(_values_match, row, expected_row)
        ):
            raise AssertionError(
                f"{len(actual)} rows for {len(expected)} expected; first difference:\n"
                f"got      {row!r:.400}\nexpected {expected_row!r:.400}"
            )
