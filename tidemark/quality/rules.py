"""Generic data quality checks. Each returns the violating rows, so callers can either count or list them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.market import SENTIMENT_LABELS, SENTIMENT_RANGE
from tidemark.operators.frames import prepend_literals, union_all


def find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return rows matching any violation condition, with the violated rule names listed in order in ``broken``.

    The filter is pushed down to the Parquet scan, which can use statistics to skip row groups without violations.
    """
    violated_rules = F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )
    return df.filter(reduce(or_, rules.values())).withColumn("broken", violated_rules)


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return each non-null ``key`` missing from ``parent_df``, with its ``orphan_rows`` count and ``extra_aggs``.

    Both sides are reduced to one row per key before the join, so the large table is never shuffled in full.
    """
    child_keys = (
        child_df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("orphan_rows"), *extra_aggs)
    )
    return child_keys.join(parent_df.select(key).distinct(), key, "left_anti")


def find_future_rows(models: Mapping[str, DataFrame], today: date) -> DataFrame:
    """Return each model's keys dated after ``today``, which suggest a timestamp parsing error."""
    return union_all(
        prepend_literals(
            df.select([key for key in schemas.ASSET_DAY_KEY if key in df.columns]),
            source_model=name,
        )
        for name, df in models.items()
    ).filter(F.col("date") > today)


def amount_rules() -> dict[str, Column]:
    """Return the violation condition for each amount column: non-positive for ``close``, negative for the rest."""
    return {
        name: F.col(name) <= 0 if name == "close" else F.col(name) < 0
        for name in schemas.AMOUNT_COLUMNS
    }


def find_invalid_amounts(prices: DataFrame) -> DataFrame:
    """Return rows that violate ``amount_rules``, with the invalid columns listed in ``bad_columns``."""
    bad_columns = F.array_join("broken", ",").alias("bad_columns")
    return find_rule_violations(prices, amount_rules()).select(
        *schemas.ASSET_DAY_KEY, *schemas.AMOUNT_COLUMNS, bad_columns
    )


def find_ohlc_violations(prices: DataFrame) -> DataFrame:
    """Return one row per price record and violated OHLC consistency rule."""
    high, low = F.col("high"), F.col("low")
    rules = {
        "HIGH_BELOW_LOW": high < low,
        "OPEN_OUTSIDE_RANGE": (low <= high) & ~F.col("open").between(low, high),
        "CLOSE_OUTSIDE_RANGE": (low <= high) & ~F.col("close").between(low, high),
    }
    return find_rule_violations(prices, rules).select(
        *schemas.ASSET_DAY_KEY,
        F.explode("broken").alias("rule_name"),
        "open",
        "high",
        "low",
        "close",
    )


def find_sentiment_violations(sentiment: DataFrame) -> DataFrame:
    """Return one row per staged sentiment record and violated rule. A null label is not a violation."""
    value = F.col("fear_greed_value")
    rules = {
        "NULL_DATE": F.col("date").isNull(),
        "NULL_VALUE": value.isNull(),
        "OUT_OF_RANGE": ~value.between(*SENTIMENT_RANGE),
        "UNKNOWN_LABEL": ~F.col("classification").isin(*SENTIMENT_LABELS),
    }
    return find_rule_violations(sentiment, rules).select(
        "date",
        F.explode("broken").alias("rule_name"),
        "fear_greed_value",
        "classification",
    )
