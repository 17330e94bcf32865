"""Assertion helpers that compare DataFrames with expected rows as multisets."""

import inspect
from collections import Counter

from lineweave.queries import files, rules


def rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _to_multiset(records) -> Counter:
    return Counter(
        tuple(f"{cell + 0.0:.10g}" if isinstance(cell, float) else cell for cell in row)
        for row in records
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that ``actual`` and ``expected`` contain the same rows, ignoring order."""
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected, like {extra[:3]}; {len(missing)} missing, like {missing[:3]}"
        )


def assert_rows(df, expected) -> None:
    """Assert that a DataFrame contains exactly the ``expected`` rows, ignoring order."""
    assert_same_rows(rows(df), expected)
