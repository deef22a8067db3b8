"""Replay the quality gates for every day of a period, with a single pass over RAW per gate.

A range join between rows and check times would compare every row with every check. Instead, rows are pre-aggregated by
ingestion hour, and only those counts are exploded across the checks that cover them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import interval_literal, tumbling_window_start
from tidemark.operators import deliveries
from tidemark.operators.features import join_daily_values
from tidemark.operators.frames import date_spine, prepend_literals, union_all
from tidemark.quality import gates

# Today's index value may not be published yet when the check runs.
EXPECTED_MISSING_DAYS = 1


@dataclass(frozen=True)
class CheckSchedule:
    """A daily check that runs at ``hour``:00 UTC on every date from ``first`` to ``last``."""

    first: date
    last: date
    hour: int = 8

    def days(self, spark: SparkSession) -> DataFrame:
        return date_spine(spark, self.first, self.last, "check_date")

    def now(self) -> Column:
        """Return the timestamp of the check on ``check_date``."""
        return F.col("check_date").cast("timestamp_ntz") + interval_literal(
            self.hour * gates.HOUR
        )

    def last_until(self, time: Column) -> Column:
        """Return the date of the last check at or before ``time``, ignoring the schedule's date bounds."""
        return (time - interval_literal(self.hour * gates.HOUR)).cast("date")

    def first_to_see(self) -> Column:
        """Return the date of the first check at or after ``_ingested_at``."""
        previous_check_date = self.last_until(
            F.col("_ingested_at") - interval_literal(timedelta.resolution)
        )
        return F.greatest(F.date_add(previous_check_date, 1), F.lit(self.first))

    def seeing(self, loads: DataFrame, lookback: Column) -> DataFrame:
        """Explode each load into one row per ``check_date`` whose ``lookback`` window (whole hours) contains it."""
        first_day = F.unix_date(self.first_to_see())
        last_day = F.unix_date(
            F.least(self.last_until(F.col("_ingested_at") + lookback), F.lit(self.last))
        )
        exploded = loads.filter(first_day <= last_day).withColumn(
            "check_date", F.explode(F.sequence(first_day, last_day))
        )
        return exploded.withColumn("check_date", F.date_from_unix_date("check_date"))


def _loads(raw: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the row ``count`` and latest ``_ingested_at`` by ingestion hour and ``keys``.

    Rows ingested exactly on the hour are grouped separately, because a check at that hour already includes them.
    """
    with_hour = raw.withColumn(
        "hour", tumbling_window_start(F.col("_ingested_at"), minutes=60)
    )
    return with_hour.groupBy(
        "hour", (F.col("_ingested_at") == F.col("hour")).alias("on_the_hour"), *keys
    ).agg(F.count("*").alias("count"), F.max("_ingested_at").alias("_ingested_at"))


def _explode_values(df: DataFrame, column_name: str, values: Sequence) -> DataFrame:
    return df.withColumn(column_name, F.explode(F.lit(list(values))))


def replay_null_checks(
    raw_tables: Mapping[str, DataFrame], schedule: CheckSchedule
) -> DataFrame:
    """Count total rows and rows with a null in a critical column, per table, check date and lookback window."""
    hours = [
        lookback // gates.HOUR
        for lookback in (gates.LOAD_NULL_WINDOW, gates.DAILY_NULL_WINDOW)
    ]
    ingested = union_all(
        prepend_literals(
            df.select("_ingested_at", gates.has_critical_null(name).alias("lacking")),
            table_name=name,
        )
        for name, df in raw_tables.items()
    )
    lookback = F.col("window_hours") * interval_literal(gates.HOUR)
    loads = schedule.seeing(
        _explode_values(
            _loads(ingested, "table_name", "lacking"), "window_hours", hours
        ),
        lookback,
    )
    spine = _explode_values(
        schedule.days(ingested.sparkSession), "table_name", list(raw_tables)
    )
    return (
        union_all([loads, _explode_values(spine, "window_hours", hours)])
        .groupBy("table_name", "check_date", "window_hours")
        .agg(
            F.zeroifnull(F.sum("count")).alias("rows_seen"),
            F.zeroifnull(F.sum(F.when(F.col("lacking"), F.col("count")))).alias(
                "null_rows"
            ),
        )
        .withColumn("passed", F.col("null_rows") == 0)
    )


def replay_freshness_checks(
    raw_tables: Mapping[str, DataFrame], schedule: CheckSchedule
) -> DataFrame:
    """Return each table's latest ingestion time and freshness as of each check. A table with no loads is not stale."""
    ingested = union_all(
        prepend_literals(df.select("_ingested_at"), table_name=name)
        for name, df in raw_tables.items()
    )
    loads = _loads(ingested, "table_name").withColumn(
        "check_date", schedule.first_to_see()
    )
    spine = _explode_values(
        schedule.days(ingested.sparkSession), "table_name", list(raw_tables)
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("check_date")
    is_stale = F.col("last_ingested_at") < schedule.now() - interval_literal(
        gates.MAX_AGE
    )
    return (
        union_all([loads.filter(F.col("check_date") <= schedule.last), spine])
        # A table has at most two rows per hour here, and one shuffle serves both the aggregate and the window.
        .repartition("table_name")
        .groupBy("table_name", "check_date")
        .agg(
            F.max(F.max("_ingested_at"))
            .over(cumulative_window)
            .alias("last_ingested_at")
        )
        .withColumn("status", F.when(is_stale, "STALE").otherwise("FRESH"))
    )


def replay_load_volume_checks(raw: DataFrame, schedule: CheckSchedule) -> DataFrame:
    """Compare each day's ingested row count as of the check with the mean over recent days that had loads."""
    loads = schedule.seeing(_loads(raw), interval_literal(gates.VOLUME_WINDOW)).select(
        "*", deliveries.ingest_date()
    )
    count = F.col("today_count")
    mean = F.col("avg_count")
    low, high = gates.EXPECTED_VOLUME_RATIO
    return (
        union_all([loads, schedule.days(raw.sparkSession)])
        .groupBy("check_date")
        .agg(
            F.sum(
                F.when(F.col("ingest_date") == F.col("check_date"), F.col("count"))
            ).alias("today_count"),
            F.try_divide(F.sum("count"), F.size(F.collect_set("ingest_date"))).alias(
                "avg_count"
            ),
        )
        .withColumn(
            "volume_status",
            F.when(count < low * mean, "LOW_VOLUME")
            .when(count > high * mean, "HIGH_VOLUME")
            .otherwise("NORMAL"),
        )
    )


def sentiment_coverage(raw_sentiment: DataFrame, schedule: CheckSchedule) -> DataFrame:
    """Count the recent dates not yet ingested as of each check, and report the earliest missing date."""
    arrivals = raw_sentiment.groupBy("date").agg(
        F.min("_ingested_at").alias("arrived_at")
    )
    expected = _explode_values(
        schedule.days(raw_sentiment.sparkSession), "age", range(gates.COVERAGE_DAYS)
    )
    missing_date = F.when(
        F.isnull("arrived_at") | (F.col("arrived_at") > schedule.now()), F.col("date")
    )
    days = F.col("missing_days")
    status = (
        F.when(days <= EXPECTED_MISSING_DAYS, "OK")
        .when(days <= gates.MAX_MISSING_DAYS, "WARN")
        .otherwise("FAIL")
    )
    return (
        join_daily_values(
            expected.withColumn("date", F.date_sub("check_date", "age")), arrivals
        )
        .groupBy("check_date")
        .agg(
            F.count(missing_date).cast("int").alias("missing_days"),
            F.min(missing_date).alias("first_missing"),
        )
        .withColumn("status", status)
    )
