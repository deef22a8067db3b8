"""CSV I/O: parse untrusted RAW price exports and round-trip any table losslessly."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from itertools import accumulate, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark import schemas
from tidemark.functions.market import finite_or_null
from tidemark.sources.files import Files

OK, MALFORMED = "ok", "malformed"
PRICE_HEADER_PREFIX = "ASSET_ID,SYMBOL,"

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FILE_OPTIONS = {
    **_DIALECT,
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark reads a quoted empty string as null unless nullValue is set to a different string.
_NULL_SENTINEL = "\0null\0"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_PRICE_RECORD_PATTERN = (
    rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schemas.RAW_PRICES) - 1}}}"
)

# A quote still unclosed after this many lines is treated as unmatched, and its line is quarantined.
MAX_RECORD_LINES = 100

# Strict formats for each type. A plain cast would also accept ' 1.5', '1d', 'NaN' or '2023-1'.
_TYPE_PATTERNS = {
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


def _cast_field(text: Column, field: StructField) -> Column:
    dtype = field.dataType.simpleString()
    if dtype == "string":
        return F.when(text != "", text)
    value = F.when(text.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z"), text).try_cast(dtype)
    return finite_or_null(value) if dtype == "double" else value


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding ``status`` and the typed RAW price columns. Headers and empty lines are skipped.

    A line with an unclosed quote or a field count that differs from the RAW schema is malformed, and all its values are
    null. In a well-formed line, an unparseable field becomes null without affecting the others.
    """
    line = F.col("line")
    string_schema = ", ".join(f"{name} string" for name in schemas.RAW_PRICES.names)
    return (
        lines.filter((line != "") & ~line.startswith(PRICE_HEADER_PREFIX))
        .withColumn(
            "status",
            F.when(line.rlike(rf"\A{_PRICE_RECORD_PATTERN}\z"), OK).otherwise(
                MALFORMED
            ),
        )
        .withColumn(
            "fields",
            F.from_csv(F.when(F.col("status") == OK, line), string_schema, _DIALECT),
        )
        .withColumns(
            {
                field.name: _cast_field(F.col("fields")[field.name], field)
                for field in schemas.RAW_PRICES
            }
        )
        .drop("fields")
    )


def read_price_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with ``parse_price_lines``, adding ``file_name``. Large files are split across tasks.

    Quoted fields may contain line breaks, so if any line has an unclosed quote, the lines that are not complete records
    are sorted and reassembled into multiline records where possible. Complete records are never shuffled.
    """
    lines = spark.read.text(path, lineSep="\n").select("_metadata.*", "value")
    text = F.col("value")
    records = lines.select("file_name", text)
    is_complete = text.rlike(rf"\A{_PRICE_RECORD_PATTERN}\z")
    if not lines.filter(
        text.contains('"') & ~is_complete & (F.regexp_count(text, F.lit('"')) % 2 == 1)
    ).isEmpty():
        sort_cols = ("file_path", "file_block_start", "row")
        masked_df = lines.withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "value": F.when(~is_complete, text),
            }
        )
        masked_df = masked_df.select(*sort_cols, *records.columns)
        fragments = masked_df.mapInArrow(_collapse_consecutive_nulls, masked_df.schema)
        fragments = fragments.repartition("file_path").sortWithinPartitions(*sort_cols)
        records = records.filter(is_complete).union(
            fragments.mapInArrow(_join_fragments, records.schema)
        )
    return parse_price_lines(
        records.select("file_name", F.regexp_replace(text, r"\r\z", "").alias("line"))
    )


def _collapse_consecutive_nulls(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_null = batch["value"].is_null().to_numpy(zero_copy_only=False)
        yield batch.filter(~is_null | np.diff(is_null, prepend=False))


def _join_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch.to_pylist())
    groups = groupby(
        lines,
        lambda line: (line["file_path"], line["file_name"], line["value"] is None),
    )
    records = (
        {"file_name": file_name, "value": record}
        for (_, file_name, is_separator), group in groups
        if not is_separator
        for record in _assemble_records(line["value"] for line in group)
    )
    while chunk := list(islice(records, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk)


def _assemble_records(lines: Iterator[str]) -> Iterator[str]:
    """Join each line with an unclosed quote to the following lines that complete its record, or yield it unchanged."""
    is_record = re.compile(_PRICE_RECORD_PATTERN).fullmatch
    lookahead = deque(islice(lines, MAX_RECORD_LINES))
    while lookahead:
        candidates = accumulate(
            lookahead if lookahead[0].count('"') % 2 else (),
            lambda acc, line: f"{acc}\n{line}",
        )
        line_count, record = next(
            ((n, text) for n, text in enumerate(candidates, 1) if is_record(text)),
            (1, lookahead[0]),
        )
        yield record
        for _ in range(line_count):
            lookahead.popleft()
        lookahead.extend(islice(lines, line_count))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write archived exports, stored as one ``line`` per row, to a new directory of text files."""
    lines.select("line").write.text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(**_FILE_OPTIONS).csv(path)


def replace_csv(df: DataFrame, path: str) -> int:
    """Write like ``write_csv``, overwriting a previous call's full or partial output, and return the row count."""
    Files(df.sparkSession, path).claim(path)
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.options(
        **_FILE_OPTIONS
    ).csv(path, mode="overwrite")
    return observation.get["rows"]


def format_for_export(raw_df: DataFrame) -> DataFrame:
    """Format a RAW table for export: uppercase column names and set empty strings and non-finite numbers to null."""
    string_cols = {
        name: F.nullif(name, F.lit(""))
        for name, dtype in raw_df.dtypes
        if dtype == "string"
    }
    double_cols = {
        name: finite_or_null(F.col(name))
        for name, dtype in raw_df.dtypes
        if dtype == "double"
    }
    return raw_df.withColumns(string_cols | double_cols).toDF(
        *map(str.upper, raw_df.columns)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with headers. Values written by ``write_csv`` round-trip unchanged."""
    return (
        spark.read.schema(schema)
        .options(**_FILE_OPTIONS, multiLine="true", nullValue=_NULL_SENTINEL)
        .csv(path)
    )
