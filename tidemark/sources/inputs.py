"""Batch and streaming readers for a directory of input tables with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.sources.files import Files

INPUT_SCHEMAS = {
    "raw_prices": schemas.RAW_PRICES,
    "raw_sentiment": schemas.RAW_SENTIMENT,
    "price_payloads": schemas.PRICE_PAYLOADS,
    "asset_meta_payloads": schemas.ASSET_META_PAYLOADS,
    "sentiment_payloads": schemas.SENTIMENT_PAYLOADS,
    "tracked_assets": schemas.TRACKED_ASSETS,
    "price_csv_lines": schemas.CSV_LINES,
    "trade_ticks": schemas.TRADE_TICKS,
}

_MIN_BYTES_PER_PARSE_TASK = 256 * 1024


@dataclass(frozen=True)
class Inputs:
    """Reader for tables stored at ``<folder>/<name>.<file_format>``, each a single file or a directory of files.

    ``file_format`` is 'parquet', 'orc' or 'json' (JSON Lines). Parquet and ORC column names are case-insensitive.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"

    def read(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(INPUT_SCHEMAS[name])
            .format(self.file_format)
            .load(self.path(name))
        )

    def read_for_parsing(self, name: str) -> DataFrame:
        """Read a table of text that is much more expensive to parse than to scan.

        Inputs with fewer partitions than cores are repartitioned if their size justifies more tasks. Inputs that
        already have enough partitions are not shuffled.
        """
        df = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = df.rdd.getNumPartitions()
        if num_partitions >= parallelism:
            return df
        target_partitions = min(
            parallelism,
            Files(self.spark, self.folder).size(self.path(name))
            // _MIN_BYTES_PER_PARSE_TASK,
        )
        return (
            df.repartition(target_partitions)
            if target_partitions > num_partitions
            else df
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).format(
            self.file_format
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Files(self.spark, self.folder).is_file(self.path(name)):
            # The file stream source requires a directory or glob, so use a glob that matches only this file.
            return reader.load(f"{self.folder}/{{{name}.{self.file_format}}}")
        return reader.load(self.path(name))
