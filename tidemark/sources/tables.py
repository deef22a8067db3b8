"""Versioned Parquet tables that commit data atomically, together with the writing job's high-water marks.

Spark's built-in overwrite deletes the old files before the new ones exist, and its append can leave partial output.
Here Spark writes to a hidden temp directory, and one rename commits it as the next ``version=<n>``. A failed job thus
leaves the previous version readable, and a job may read the table it overwrites. Old versions are never deleted.

``version`` and ``period`` are ordinary partition columns, so Spark handles partition pruning.
Each table assumes a single writer at a time and a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.times import TimeUnit, format_period
from tidemark.operators.frames import empty_frame
from tidemark.schemas import build_schema
from tidemark.sources.files import Files, table_writer

HighWaterMarks = Mapping[str, int]

VERSION, PERIOD = "version", "period"
WHOLE_TABLE = "all"
_STATE_FILE = "_state.json"


@dataclass(frozen=True)
class Partitioning:
    """Partition a table by the month, day or hour of a date or timestamp column."""

    column: str
    unit: TimeUnit


@dataclass(frozen=True)
class TableSpec:
    """A table's location and schema. ``bookkeeping`` holds internal metadata columns, hidden from reads by default."""

    layer: str
    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    bookkeeping: StructType = field(default_factory=StructType)
    append_only: bool = False

    @property
    def stored_schema(self) -> StructType:
        return build_schema(self.schema, self.bookkeeping)


@dataclass(frozen=True)
class TableState:
    """Metadata for a table version. ``periods`` maps each partition to the version storing it, unless append-only."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    unit: TimeUnit | None = None
    periods: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    append_only: bool = False


@dataclass(frozen=True)
class WriteResult:
    """The rows stored by a single write, including metadata columns, and their count."""

    scan: Callable[[], DataFrame]
    row_count: int

    @cached_property
    def rows(self) -> DataFrame:
        return self.scan()


def read_latest_state(files: Files, table_path: str) -> TableState:
    """Read the latest version's state, using binary search as versions are contiguous. Version 0 means no table."""

    def is_missing(version: int) -> bool:
        return not files.exists(f"{table_path}/{VERSION}={version}")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    return (
        TableState(
            **json.loads(
                files.read_text(f"{table_path}/{VERSION}={latest}/{_STATE_FILE}")
            )
        )
        if latest
        else TableState()
    )


class VersionedTable:
    """Base class for tables. An unwritten table reads as empty, and reads are snapshots unaffected by later writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        on_change: Callable[[], None],
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._files = Files(spark, path)
        self._on_change = on_change

    def state(self) -> TableState:
        return read_latest_state(self._files, self.path)

    def read(self, *, bookkeeping: bool = False) -> DataFrame:
        """Read all current rows. Set ``bookkeeping`` to include the metadata columns, ``version`` and ``period``."""
        df = self._current()
        return df if bookkeeping else df.select(self.spec.schema.names)

    def between(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the rows whose partitioning column falls between ``start_date`` and ``end_date``, inclusive."""
        unit = self._unit(self.state())
        day = F.col(self.spec.partitioning.column).cast("date")
        df = self._current()
        if start_date:
            df = df.filter(
                (F.col(PERIOD) >= format_period(F.lit(start_date), unit))
                & (day >= start_date)
            )
        if end_date:
            df = df.filter(
                (F.col(PERIOD) <= format_period(F.lit(f"{end_date} 23"), unit))
                & (day <= end_date)
            )
        return df.select(self.spec.schema.names)

    def period(self) -> Column:
        """Return the partition value expression, at the granularity the table was last partitioned by."""
        return self._period(self._unit(self.state()))

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``. The result size is bounded by the time range covered."""
        return {name for (name,) in df.select(self.period()).distinct().collect()}

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self.state().version == 0:
            self.mark({})

    def mark(self, marks: HighWaterMarks) -> None:
        """Commit high-water marks without changing any data."""
        self._publish(self._new_draft(), self.state(), marks)

    def _current(self) -> DataFrame:
        raise NotImplementedError

    def _unit(self, state: TableState) -> TimeUnit | None:
        return state.unit or (self.spec.partitioning and self.spec.partitioning.unit)

    def _period(self, unit: TimeUnit | None) -> Column:
        return (
            format_period(F.col(self.spec.partitioning.column), unit)
            if unit
            else F.lit(WHOLE_TABLE)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = build_schema(
            self.spec.stored_schema, **{VERSION: "int", PERIOD: "string"}
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths) if paths else empty_frame(self.spark, schema)

    def _new_draft(self) -> str:
        return f"{self.path}/_draft-{uuid.uuid4().hex}"

    def _write(
        self, df: DataFrame, base: TableState, *, gather: bool
    ) -> tuple[str, list[str], WriteResult]:
        """Write ``df`` to a temp directory and return its path, the partitions written and a ``WriteResult``.

        The result is readable once committed as the version after ``base``. ``gather`` rebalances the data, merging
        small partitions and splitting large ones. Without it, each task writes its own files with no shuffle.
        """
        temp_dir = self._new_draft()
        observation = Observation()
        stored_schema = self.spec.stored_schema
        metadata_columns = [
            name for name in self.spec.bookkeeping.names if name in df.columns
        ]
        df = df.select(*self.spec.schema.names, *metadata_columns).to(stored_schema)
        df = df.withColumn(PERIOD, self._period(self._unit(base)))
        if gather and self.spec.partitioning:
            df = df.hint("rebalance", PERIOD)
        table_writer(df.observe(observation, F.count("*").alias("rows"))).partitionBy(
            PERIOD
        ).save(temp_dir)
        partitions = [
            name.partition("=")[2]
            for name in self._files.names_in(temp_dir)
            if name.startswith(PERIOD)
        ]
        paths = [f"{self.path}/{VERSION}={base.version + 1}"] if partitions else []
        return (
            temp_dir,
            partitions,
            WriteResult(
                lambda: self._scan(paths).select(stored_schema.names),
                observation.get["rows"],
            ),
        )

    def _publish(
        self, temp_dir: str, base: TableState, marks: HighWaterMarks | None
    ) -> None:
        """Commit ``temp_dir`` as the version after ``base``. Fails if a concurrent writer committed it first."""
        state = replace(
            base,
            version=base.version + 1,
            schema=self.spec.schema.jsonValue(),
            unit=self._unit(base),
            marks={**base.marks, **(marks or {})},
            append_only=self.spec.append_only,
        )
        self._files.write_text(f"{temp_dir}/{_STATE_FILE}", json.dumps(asdict(state)))
        self._files.publish(temp_dir, f"{self.path}/{VERSION}={state.version}")
        self._on_change()


class AppendOnlyTable(VersionedTable):
    """An append-only table. All versions are live, so any Parquet reader or stream can read its directory directly."""

    def _current(self) -> DataFrame:
        return self._scan([self.path] if self._files.exists(self.path) else [])

    def added(self, after: int, through: int) -> DataFrame:
        """Read the rows appended between versions ``after`` (exclusive) and ``through`` (inclusive)."""
        return (
            self._current()
            .filter(F.col(VERSION).between(after + 1, through))
            .select(self.spec.schema.names)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of all existing and future rows, with the declared schema."""
        self.create()
        reader = self.spark.readStream.schema(self.spec.schema).option(
            "recursiveFileLookup", True
        )
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(self.path)

    def append(
        self,
        df: DataFrame,
        marks: HighWaterMarks | None = None,
        *,
        compact: bool = True,
    ) -> WriteResult:
        """Append ``df`` and update ``marks`` atomically.

        Without ``compact``, each task writes its own files with no shuffle, which suits copying large files.
        """
        current = self.state()
        temp_dir, partitions, result = self._write(df, current, gather=compact)
        if partitions or marks or current.version == 0:
            self._publish(temp_dir, current, marks)
        else:
            self._files.remove_folder(temp_dir)
        return result


class Table(VersionedTable):
    """A table that supports full and partition-level overwrites."""

    def _current(self) -> DataFrame:
        return self._scan_periods(self.state().periods.items())

    def _scan_periods(self, partition_versions: Iterable[tuple[str, int]]) -> DataFrame:
        return self._scan(
            [
                f"{self.path}/{VERSION}={version}/{PERIOD}={name}"
                for name, version in partition_versions
            ]
        )

    def replaced_by(self, partitions: Collection[str]) -> DataFrame:
        """Read the rows that ``replace_periods`` would overwrite, including metadata columns."""
        partition_versions = [
            entry for entry in self.state().periods.items() if entry[0] in partitions
        ]
        return self._scan_periods(partition_versions).select(
            self.spec.stored_schema.names
        )

    def replace(
        self,
        df: DataFrame,
        marks: HighWaterMarks | None = None,
        unit: TimeUnit | None = None,
    ) -> WriteResult:
        """Overwrite all rows and high-water marks, and set the partition granularity to ``unit`` if given."""
        current = self.state()
        base = TableState(current.version, unit=unit or current.unit)
        temp_dir, partitions, result = self._write(
            df, base, gather=self._unit(base) != "month"
        )
        self._publish(
            temp_dir,
            replace(base, periods=dict.fromkeys(partitions, base.version + 1)),
            marks,
        )
        return result

    def replace_periods(
        self,
        partitions: Collection[str],
        df: DataFrame,
        marks: HighWaterMarks | None = None,
        *,
        compact: bool = True,
    ) -> WriteResult:
        """Overwrite ``partitions`` with ``df`` and update ``marks`` atomically.

        Rows may create new partitions but must not fall in an existing one that is not listed. Without ``compact``,
        monthly partitions are written with no shuffle, as in ``replace``.
        """
        current = self.state()
        temp_dir, written, result = self._write(
            df, current, gather=compact or self._unit(current) != "month"
        )
        unchanged = {
            name: version
            for name, version in current.periods.items()
            if name not in partitions
        }
        if conflicts := unchanged.keys() & written:
            raise ValueError(
                f"rows for {self.spec.name} fall outside the replaced periods: {sorted(conflicts)}"
            )
        self._publish(
            temp_dir,
            replace(
                current, periods=unchanged | dict.fromkeys(written, current.version + 1)
            ),
            marks,
        )
        return result
