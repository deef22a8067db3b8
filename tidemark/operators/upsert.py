"""MERGE semantics implemented as an aggregation, since plain Parquet has no row-level writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.frames import union_all

INSERTED = "INSERTED"
UPDATED = "UPDATED"
CHANGED = "CHANGED"
SAME = "SAME"
KEPT = "KEPT"


class DuplicateKeyError(ValueError):
    """Raised when a merge source has multiple rows for one key, which would make the result nondeterministic."""


def validate_keys_and_get_groups(
    source_df: DataFrame, keys: Sequence[str], group_expr: Column
) -> set:
    """Validate that ``keys`` are unique in ``source_df`` and return the distinct values of ``group_expr``.

    ``group_expr`` must be a low-cardinality expression over ``keys``. A single aggregation serves both purposes.
    Raises ``DuplicateKeyError`` with an example key if there are duplicates.
    """
    duplicate_key = F.min(F.when(F.col("count") > 1, F.struct(*keys)))
    duplicate_by_group = dict(
        source_df.groupBy(*keys)
        .count()
        .groupBy(group_expr)
        .agg(duplicate_key)
        .collect()
    )
    if duplicates := [key for key in duplicate_by_group.values() if key]:
        raise DuplicateKeyError(
            f"the source repeats keys, such as {duplicates[0].asDict()}"
        )
    return set(duplicate_by_group)


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    compare: Sequence[str] = (),
) -> DataFrame:
    """Merge ``source_df`` into ``target_df`` on ``keys``, returning the source's columns plus ``action``.

    A matched row takes the source's values, including nulls, except in the ``insert_only`` columns. Its action is
    UPDATED or, if ``compare`` is given, CHANGED when any of those columns differs and SAME otherwise. Unmatched source
    rows are INSERTED and unmatched target rows are KEPT. Key matching is null-safe.
    """
    joined_df = join_target_and_source(
        target_df.select(source_df.columns), source_df, keys
    )
    return resolve_merge_actions(joined_df, keys, insert_only, compare).select(
        *source_df.columns, "action"
    )


def join_target_and_source(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    partition_key: str | None = None,
) -> DataFrame:
    """Return one row per key with the non-key columns as structs ``old`` (target) and ``new`` (source), null if absent.

    Setting ``partition_key`` to one of the keys lets downstream windows over that key avoid another shuffle.
    """
    sides = {"old": target_df, "new": source_df}
    combined_df = union_all(
        df.select(*keys, F.struct(df.drop(*keys).columns).alias(side))
        for side, df in sides.items()
    )
    grouped = (
        combined_df.repartition(partition_key) if partition_key else combined_df
    ).groupBy(*keys)
    return grouped.agg(*(F.first(side, ignorenulls=True).alias(side) for side in sides))


def resolve_merge_actions(
    joined_df: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    compare: Sequence[str] = (),
) -> DataFrame:
    """Apply the ``upsert`` rules to the output of ``join_target_and_source``, returning merged rows with ``action``."""
    old = F.col("old")
    new = F.col("new")
    value_cols = joined_df.schema["new"].dataType.names
    matched_action = F.lit(UPDATED)
    if compare:
        is_unchanged = F.struct(*[old[name] for name in compare]) == F.struct(
            *[new[name] for name in compare]
        )
        matched_action = F.when(is_unchanged, SAME).otherwise(CHANGED)

    def merge_column(name: str) -> Column:
        keep_old = old.isNotNull() if name in insert_only else new.isNull()
        return F.when(keep_old, old[name]).otherwise(new[name]).alias(name)

    action = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull(), KEPT)
        .otherwise(matched_action)
    )
    return joined_df.select(
        *keys, *map(merge_column, value_cols), action.alias("action")
    )
