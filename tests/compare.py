"""Multiset comparison of Spark results with expected rows."""

from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(actual_rows, expected_rows, label=""):
    a, b = as_bag(actual_rows), as_bag(expected_rows)
    if a != b:
        extra = list((a - b).elements())[:3]
        missing = list((b - a).elements())[:3]
        raise AssertionError(
            f"{label}: {sum((a - b).values())} unexpected, {sum((b - a).values())} missing; "
            f"e.g. unexpected {extra} missing {missing}"
        )
