"""Neighbouring rows in a per-key time order, without one task per key.

The fraud rules look at each card's previous and next transactions.  A plain
``Window.partitionBy('card_num')`` puts every transaction of a card in one
task, and one card can carry a large share of all rows, which no skew handling
can split.  ``neighbours`` therefore windows over ``(key, time bucket)``
partitions and repairs the rows at bucket edges from a small per-bucket
summary:

1. Within each bucket, ``lag``/``lead`` give every neighbour that lies in the
   same bucket; ``row_number`` and the bucket size tell which rows are near an
   edge.
2. Per bucket, the last ``lags`` and first ``leads`` rows are kept (at most
   ``lags + leads`` rows per bucket).
3. A window over the per-bucket summaries of a key (one row per non-empty
   bucket, so bounded by the time span, not the data) collects the tails of
   the ``lags`` preceding buckets and the heads of the ``leads`` following
   ones.  Every non-empty bucket holds at least one row, so that is enough
   however far apart the buckets are.
4. The summary is joined back on ``(key, bucket)``, which is already how the
   rows are partitioned, and edge rows take their neighbours from it.

The result equals the unbucketed window exactly, for any bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import seconds_between

# One hour keeps the hottest key's rows spread over many tasks while the
# per-bucket summary stays small next to the rows themselves.
DEFAULT_BUCKET_SECONDS = 3600
# Rows near a bucket's edge are shown to the next one too; with six hours a third of them are, for a reach of one hour.
NEAR_BUCKET_SECONDS = 6 * 3600


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def group_keys(df: DataFrame, columns: list[str], prefix: str = "_g") -> tuple[DataFrame, list[str]]:
    """Non-null stand-ins for grouping columns, so a NULL key is a group too.

    Each column becomes its text (NULL as empty) plus a NULL flag.  Windows
    and joins on the stand-ins use plain equality, so a join on them lines up
    with the hash partitioning of a window on them and needs no re-shuffle.
    """
    names: list[str] = []
    for i, c in enumerate(columns):
        df = df.withColumn(f"{prefix}{i}", F.coalesce(F.col(c).cast("string"), F.lit("")))
        df = df.withColumn(f"{prefix}n{i}", F.col(c).isNull())
        names += [f"{prefix}{i}", f"{prefix}n{i}"]
    return df, names


def neighbours(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    time_col: str,
    carry: list[str],
    lags: int = 1,
    leads: int = 0,
    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prev_1 .. prev_{lags}`` and ``next_1 .. next_{leads}``.

    Each is a struct of the ``carry`` columns of the k-th row before or after
    in ``order_by`` order within ``partition_by``, or NULL when there is none.
    ``order_by`` must make the order total (e.g. time, then id) and begin with
    ``time_col``.  ``bucket_seconds=None`` uses a single window per key.
    """
    rec = F.struct(*[F.col(c) for c in carry])
    if bucket_seconds is None:
        w = Window.partitionBy(*partition_by).orderBy(*order_by)
        out = df
        for k in range(1, lags + 1):
            out = out.withColumn(f"prev_{k}", F.lag(rec, k).over(w))
        for k in range(1, leads + 1):
            out = out.withColumn(f"next_{k}", F.lead(rec, k).over(w))
        return out

    x, group = group_keys(df, partition_by)
    keys = [*group, "_bucket"]
    x = x.withColumn("_bucket", F.floor(epoch_seconds(time_col) / F.lit(bucket_seconds))).withColumn("_rec", rec)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = x.withColumn("_pos", F.row_number().over(w)).withColumn("_cnt", F.count(F.lit(1)).over(whole).cast("int"))
    for k in range(1, lags + 1):
        x = x.withColumn(f"_lag_{k}", F.lag("_rec", k).over(w))
    for k in range(1, leads + 1):
        x = x.withColumn(f"_lead_{k}", F.lead("_rec", k).over(w))

    in_tail = F.col("_pos") > F.col("_cnt") - lags
    in_head = F.col("_pos") <= leads
    edge = x.where(in_tail | in_head)
    summary = edge.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(in_tail, F.struct("_pos", "_rec")))).alias("_tail"),
        F.sort_array(F.collect_list(F.when(in_head, F.struct("_pos", "_rec")))).alias("_head"),
    )
    summary = summary.select(
        *keys,
        F.transform("_tail", lambda e: e["_rec"]).alias("_tail"),
        F.transform("_head", lambda e: e["_rec"]).alias("_head"),
    )
    ws = Window.partitionBy(*group).orderBy("_bucket")
    cols = [*keys]
    if lags:
        before = F.flatten(F.collect_list("_tail").over(ws.rowsBetween(-lags, -1)))
        summary = summary.withColumn("_before", F.reverse(F.slice(F.reverse(before), 1, lags)))
        cols.append("_before")
    if leads:
        after = F.flatten(F.collect_list("_head").over(ws.rowsBetween(1, leads)))
        summary = summary.withColumn("_after", F.slice(after, 1, leads))
        cols.append("_after")
    joined = x.join(summary.select(*cols), keys, "inner")

    out = joined
    for k in range(1, lags + 1):
        from_before = F.try_element_at("_before", F.col("_pos") - F.lit(k + 1))
        out = out.withColumn(f"prev_{k}", F.when(F.col("_pos") > k, F.col(f"_lag_{k}")).otherwise(from_before))
    for k in range(1, leads + 1):
        from_after = F.try_element_at("_after", F.col("_pos") + F.lit(k) - F.col("_cnt"))
        out = out.withColumn(
            f"next_{k}", F.when(F.col("_pos") + k <= F.col("_cnt"), F.col(f"_lead_{k}")).otherwise(from_after)
        )
    helpers = [*group, "_bucket", "_rec", "_pos", "_cnt", "_before", "_after"]
    helpers += [f"_lag_{k}" for k in range(1, lags + 1)] + [f"_lead_{k}" for k in range(1, leads + 1)]
    return out.drop(*[h for h in helpers if h in out.columns])


def near_neighbours(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    time_col: str,
    carry: list[str],
    reach_seconds: int,
    lags: int = 1,
    leads: int = 0,
    bucket_seconds: int | None = NEAR_BUCKET_SECONDS,
) -> DataFrame:
    """``neighbours`` for rules that look at most ``reach_seconds`` away: a neighbour further off is NULL.

    A row within reach of a time bucket's edge is shown to the bucket beyond it
    too. So every bucket holds all that its rows can see, and one window finds
    it: no summary, no join. ``carry`` must hold ``time_col``.
    """
    x, group = df, [*partition_by]
    if bucket_seconds is not None:
        def bucket(shift: int) -> Column:
            return F.floor((epoch_seconds(time_col) + F.lit(shift)) / F.lit(bucket_seconds))

        x = df.select("*", bucket(0).alias("_own"), F.explode(F.sequence(bucket(-reach_seconds), bucket(reach_seconds))).alias("_bucket"))
        group.append("_bucket")
    w = Window.partitionBy(*group).orderBy(*order_by)
    found = {f"prev_{k}": (F.lag, k) for k in range(1, lags + 1)} | {f"next_{k}": (F.lead, k) for k in range(1, leads + 1)}
    # Column by column, so that the shuffled rows carry nothing twice.
    x = x.select("*", *[at(c, k).over(w).alias(f"_{name}_{c}") for name, (at, k) in found.items() for c in carry])
    if bucket_seconds is not None:
        x = x.where(F.col("_bucket") == F.col("_own"))
    return x.select(*df.columns, *[
        F.when(
            F.abs(seconds_between(f"_{name}_{time_col}", time_col)) <= reach_seconds, F.struct(*[F.col(f"_{name}_{c}").alias(c) for c in carry])
        ).alias(name)
        for name in found
    ])
