"""Keyed upsert and append of batches into a raw table.

Batches are applied in a declared order.  The sequential semantics (each
batch updates the rows matching its keys, inserts the rest) reduce to one
aggregate per key: a target row takes the values of the *last* batch row
holding its key, and a key new to the target is inserted once with the kept
columns of the *first* batch row that inserted it.  So a whole backlog of
batches merges with one aggregate and two joins, never one job per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all_not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def repeated_key_batches(batches: DataFrame, keys: Sequence[str], batch_col: str) -> DataFrame:
    """Batch ids in which two rows share a non-null key."""
    return (
        batches.where(_all_not_null(keys))
        .groupBy(batch_col, *keys)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(batch_col)
        .distinct()
    )


def keyed_upsert(
    target: DataFrame,
    batches: DataFrame,
    keys: Sequence[str] = ("country_currency_code", "date"),
    update_cols: Sequence[str] = ("usd_exchange_rate", "date_timestamp", "source"),
    order_cols: Sequence[str] = ("loaded_at", "batch_id"),
    batch_col: str = "batch_id",
    reject_repeated_keys: bool = True,
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge ordered batches into ``target`` on ``keys`` with plain equality.

    Matched target rows (all copies) take ``update_cols`` from the last batch
    row holding their key, NULLs included; other target columns are kept.
    Keys absent from the target are inserted once.  Rows with a NULL key never
    match and are inserted as they are.  Nothing is deleted.  When
    ``reject_repeated_keys`` is set, a batch that repeats a non-null key is
    rejected whole.

    ``stage`` materialises the per-key batch aggregate (for example as a
    table in the run folder) so that the planner sees its real size and can
    broadcast it into the join with the large target.

    Returns ``(merged, rejected)`` where ``rejected`` lists rejected batch ids.
    """
    columns = target.columns
    keep_cols = [c for c in columns if c not in keys and c not in update_cols]
    if reject_repeated_keys:
        rejected = repeated_key_batches(batches, keys, batch_col)
        accepted = batches.join(rejected, batch_col, "left_anti")
    else:
        rejected = batches.select(batch_col).where(F.lit(False))
        accepted = batches
    order = F.struct(*[F.col(c) for c in order_cols])
    keyed = accepted.where(_all_not_null(keys))
    per_key = keyed.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in keep_cols]), order).alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in update_cols]), order).alias("_last"),
    )
    if stage is not None:
        per_key = stage(per_key, "batch_keys")

    updated = target.join(per_key.select(*keys, "_last"), list(keys), "left").select(
        *[
            (
                F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c)
                if c in update_cols
                else F.col(c)
            )
            for c in columns
        ]
    )
    target_keys = target.select(*keys).where(_all_not_null(keys)).distinct()
    inserted = per_key.join(target_keys, list(keys), "left_anti").select(
        *[
            F.col(f"_last.{c}").alias(c) if c in update_cols
            else F.col(f"_first.{c}").alias(c) if c in keep_cols
            else F.col(c)
            for c in columns
        ]
    )
    null_keyed = accepted.where(~_all_not_null(keys)).select(*columns)
    merged = updated.unionByName(inserted).unionByName(null_keyed)
    return merged, rejected


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """One row per non-null key with the values of its last row in order."""
    order = F.struct(*[F.col(c) for c in order_cols])
    agg = rows.where(_all_not_null(keys)).groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_v")
    )
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
