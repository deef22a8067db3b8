"""Publish the staged and curated tables for external tools that do not use this library.

Each table is written to a fixed folder as plain Parquet, partitioned by month, and registered in the SQL catalog.
Spark overwrites the folder in place, so it is incomplete while a publish is running. The published versions are
checkpointed only after the write, so the next run completes an interrupted publish.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import format_period
from tidemark.operators.frames import prepend_literals, union_all
from tidemark.schemas import build_schema
from tidemark.session import run_concurrently
from tidemark.sources.files import Files, table_writer
from tidemark.sources.lake import (
    DIM_ASSET,
    FACT_MARKET_DAILY,
    MART_VOLATILITY,
    STG_PRICES,
    STG_SENTIMENT,
    Lake,
)
from tidemark.sources.tables import PERIOD, HighWaterMarks, TableSpec

log = logging.getLogger(__name__)

PUBLISHED_TABLES = (
    STG_PRICES,
    STG_SENTIMENT,
    DIM_ASSET,
    FACT_MARKET_DAILY,
    MART_VOLATILITY,
)
PROGRESS_DIR = "_publications"

_MONTH, _MONTH_LENGTH = "month", len("2025-01")
_MONTH_PARTITIONED_TABLES = (STG_PRICES, FACT_MARKET_DAILY, MART_VOLATILITY)


@dataclass(frozen=True)
class Publication:
    """Destination for published tables: files in ``<location>/<name>``, registered as ``<database>.<name>``."""

    location: str
    database: str

    def folder(self, spec: TableSpec) -> str:
        return f"{self.location}/{spec.name}"

    def sql_name(self, spec: TableSpec) -> str:
        return f"`{self.database}`.{spec.name}"


def publish(lake: Lake, publication: Publication) -> None:
    """Sync every published table with the lake. For the price and fact tables, only changed months are rewritten."""
    location = Files(lake.spark, publication.location).absolute(publication.location)
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{publication.database}` LOCATION {{at}}",
        at=location,
    )
    run_concurrently(
        lake.spark,
        *(
            partial(_publish_table, lake, publication, spec)
            for spec in PUBLISHED_TABLES
        ),
    )


def _publish_table(lake: Lake, publication: Publication, spec: TableSpec) -> None:
    files = Files(lake.spark, publication.location)
    catalog = lake.spark.catalog
    table_name = publication.sql_name(spec)
    output_dir = files.absolute(publication.folder(spec))
    checkpoint_table = lake.table(
        TableSpec(
            PROGRESS_DIR,
            hashlib.sha256(output_dir.encode()).hexdigest(),
            build_schema(),
        )
    )
    # Spark writes this marker when an overwrite completes, so a missing marker indicates an interrupted write.
    is_complete = files.exists(f"{output_dir}/_SUCCESS")
    published_versions = checkpoint_table.state().marks if is_complete else {}
    # Partitions deleted since the last publish get version 0.
    source_versions = dict.fromkeys(published_versions, 0) | _get_source_versions(
        lake, spec
    )
    if not is_complete or source_versions != published_versions:
        files.claim(output_dir)
        _write(
            lake,
            spec,
            output_dir,
            (
                _find_changed_months(source_versions, published_versions)
                if spec.partitioning
                else None
            ),
        )
    if not catalog.tableExists(table_name):
        partition_clause = (
            f"PARTITIONED BY ({_MONTH} string)"
            if spec in _MONTH_PARTITIONED_TABLES
            else ""
        )
        table_ddl = (
            f"{table_name} ({spec.schema.toDDL()}) USING parquet {partition_clause}"
        )
        lake.spark.sql(f"CREATE TABLE {table_ddl} LOCATION {{at}}", at=output_dir)
    if spec in _MONTH_PARTITIONED_TABLES:
        lake.spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
    catalog.refreshTable(table_name)
    if source_versions != published_versions:
        checkpoint_table.mark(source_versions)
    log.info("%s is published in %s", table_name, output_dir)


def _get_source_versions(lake: Lake, spec: TableSpec) -> dict[str, int]:
    """Return the version of each partition, or of each source table if ``spec`` is not partitioned."""
    if spec.partitioning:
        return lake.table(spec).state().periods
    sources = (FACT_MARKET_DAILY, DIM_ASSET) if spec is MART_VOLATILITY else (spec,)
    return {source.name: lake.table(source).state().version for source in sources}


def _find_changed_months(
    source_versions: HighWaterMarks, published_versions: HighWaterMarks
) -> set[str] | None:
    """Return the months to rewrite, or None for a full overwrite (on first publish, or if a month has become empty)."""
    changed_months = {
        name[:_MONTH_LENGTH]
        for name, _ in source_versions.items() - published_versions.items()
    }
    non_empty_months = {
        name[:_MONTH_LENGTH] for name, version in source_versions.items() if version
    }
    return (
        changed_months
        if published_versions and changed_months <= non_empty_months
        else None
    )


def _write(
    lake: Lake, spec: TableSpec, output_dir: str, months: set[str] | None
) -> None:
    if months is None:
        df = lake.read(spec)
    else:
        source_rows = lake.table(spec).read(bookkeeping=True)
        df = source_rows.filter(
            F.substring(PERIOD, 1, _MONTH_LENGTH).isin(months)
        ).select(spec.schema.names)
    writer = table_writer(df)
    if spec in _MONTH_PARTITIONED_TABLES:
        writer = table_writer(
            df.withColumn(_MONTH, format_period(F.col("date"), _MONTH))
        ).partitionBy(_MONTH)
    writer.option(
        "partitionOverwriteMode", "static" if months is None else "dynamic"
    ).parquet(output_dir, mode="overwrite")


def control_totals(spark: SparkSession, publication: Publication) -> DataFrame:
    """Compute the ``row_count`` and ``control_sum`` per ``reader``, table and month.

    The 'files' reader scans every Parquet file under the table's folder, and 'sql' queries the catalog table.
    """
    measures = [
        (STG_PRICES, F.col("close")),
        (STG_SENTIMENT, F.col("fear_greed_value")),
        (FACT_MARKET_DAILY, F.abs("log_return_1d")),
        (MART_VOLATILITY, F.col("volatility_30d")),
    ]
    measure_dfs = [
        prepend_literals(
            df.select("date", measure.cast("double").alias("value")),
            reader=reader,
            table_name=spec.name,
        )
        for spec, measure in measures
        for reader, df in {
            "files": spark.read.schema(spec.schema).parquet(
                publication.folder(spec), recursiveFileLookup=True
            ),
            "sql": spark.table(publication.sql_name(spec)),
        }.items()
    ]
    monthly_groups = union_all(measure_dfs).groupBy(
        "reader", "table_name", F.trunc("date", "month").alias("month_start")
    )
    return monthly_groups.agg(
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum("value")).alias("control_sum"),
    )
