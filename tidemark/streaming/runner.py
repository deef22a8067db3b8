"""Run streaming queries that write micro-batches to the lake with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tidemark.sources.files import Files
from tidemark.sources.lake import Lake
from tidemark.sources.tables import HighWaterMarks, VersionedTable

CHECKPOINT_AREA = "_streams"


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process all available input and stop or, if ``every`` is set, keep running at that interval.

    ``files_per_batch`` limits the files read from each source per micro-batch; the rest go to later micro-batches.
    """

    every: timedelta | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. On restart, Spark replays an unfinished batch with the same batch ID (``number``).

    To make a write idempotent, commit ``mark`` with its rows and skip the write if ``is_in`` is true for the table.
    Batch IDs reset when a checkpoint is lost, so they are unique only together with the checkpoint's ``query_id``.
    """

    stream: str
    query_id: str
    number: int
    rows: DataFrame

    @property
    def mark(self) -> HighWaterMarks:
        return {self.query_id: self.number}

    def is_in(self, table: VersionedTable) -> bool:
        return table.state().marks.get(self.query_id, -1) >= self.number


def run_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    trigger_config: Pace = AVAILABLE_NOW,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream``, resuming from the checkpoint for ``name``."""
    checkpoint = lake.path(CHECKPOINT_AREA, name)

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Files(lake.spark, checkpoint).read_text(f"{checkpoint}/metadata")
        )["id"]
        process_batch(MicroBatch(name, query_id, batch_id, batch_df))

    trigger = (
        {"processingTime": f"{trigger_config.every.total_seconds()} seconds"}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(dispatch_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer.queryName(f"{name} into {lake.root}").trigger(
        **trigger
    ).start().awaitTermination()
