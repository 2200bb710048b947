"""Relational sources and sinks over JDBC.

The client, account and card tables are extracted in full each business date.
``read_snapshot`` reads a table in parallel key ranges: one WHERE clause per
range, together covering every row exactly once (NULL keys fall in the first
range).  Keys are text with leading zeros, so ranges are text ranges, not the
numeric ``partitionColumn`` bounds Spark offers.  Nothing else is pushed to
the source, because a snapshot must be complete.  ``write_table`` appends a
DataFrame in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def key_range_predicates(key: str, bounds: list[str]) -> list[str]:
    """WHERE clauses splitting ``key`` at the sorted ``bounds`` into len(bounds) + 1 ranges."""
    bounds = sorted(set(bounds))
    predicates = []
    lower = None
    for upper in [*bounds, None]:
        parts = []
        if lower is not None:
            parts.append(f"{key} >= {_quote(lower)}")
        if upper is not None:
            parts.append(f"{key} < {_quote(upper)}")
        clause = " AND ".join(parts) if parts else "1 = 1"
        if lower is None:
            clause = f"({clause}) OR {key} IS NULL"
        predicates.append(clause)
        lower = upper
    return predicates


def digit_bounds(width: int, parts: int) -> list[str]:
    """Evenly spaced bounds for keys of ``width`` decimal digits."""
    step = 10**width // parts
    return [str(i * step).zfill(width) for i in range(1, parts)]


def read_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    bounds: list[str],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A full extract of ``table``, read as one task per key range."""
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    return spark.read.jdbc(url, table, predicates=key_range_predicates(key, bounds), properties=props)


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    mode: str = "append",
) -> None:
    """Insert the rows of ``df`` into ``table`` in batches of ``batch_size``."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode=mode, properties=props)
