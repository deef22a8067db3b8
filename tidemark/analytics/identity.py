"""Entity resolution for tokens that have multiple asset ids due to migrations and renames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.operators.components import with_component
from tidemark.operators.skew import with_group_totals


def resolve_asset_identities(prices_df: DataFrame) -> DataFrame:
    """Group asset ids into connected components by shared name, ignoring case.

    The most recently priced id in each group becomes its ``current_asset_id``. Ids that share a name are linked to
    their minimum id rather than pairwise, so the edge count stays linear even for common names.
    """
    names_df = scratch.materialize(
        prices_df.groupBy("asset_id", F.lower("name").alias("name")).agg(
            F.max("date").alias("last_date")
        )
    )
    edges_df = with_group_totals(
        names_df.filter(F.col("name") != ""),
        ["name"],
        "asset_id",
        least=(F.min, "asset_id"),
    )
    assets_df = names_df.groupBy("asset_id").agg(F.max("last_date").alias("last_date"))
    groups_df = with_group_totals(
        with_component(
            assets_df, "asset_id", edges_df.select("asset_id", "least"), "group_id"
        ),
        ["group_id"],
        "asset_id",
        group_size=(F.sum, F.lit(1)),
        current=(F.min, F.struct(-F.unix_date("last_date"), "asset_id")),
    )
    return groups_df.select(
        "asset_id",
        "group_id",
        "group_size",
        F.col("current.asset_id").alias("current_asset_id"),
    )
