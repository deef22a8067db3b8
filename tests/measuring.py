"""Collect input, shuffle and output row counts for the Spark jobs in a code block, using a temporary event log."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter


@dataclass
class StageMetrics:
    """Row counts per stage."""

    read: list[int] = field(default_factory=list)
    shuffled: list[int] = field(default_factory=list)
    written: list[int] = field(default_factory=list)


@contextmanager
def _capture_event_log(context: SparkContext) -> Iterator[list[dict]]:
    jvm = context._jvm
    scala_context = context._jsc.sc()
    events = []
    conf = (
        scala_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, conf
        )
        listener.start()
        scala_context.addSparkListener(listener)
        try:
            yield events
        finally:
            scala_context.listenerBus().waitUntilEmpty(120_000)
            scala_context.removeSparkListener(listener)
            listener.stop()
        events.extend(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Collect stage metrics for the block. A job tag excludes jobs from other threads, such as background tests."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = StageMetrics()
    original_foreach_batch = DataStreamWriter.foreachBatch

    @contextmanager
    def tag_jobs() -> Iterator[None]:
        context.addJobTag(tag)
        try:
            yield
        finally:
            context.removeJobTag(tag)

    def foreach_batch_with_tag(
        writer: DataStreamWriter, batch_fn: Callable
    ) -> DataStreamWriter:
        return original_foreach_batch(
            writer, tag_jobs()(batch_fn) if tag in context.getJobTags() else batch_fn
        )

    with _capture_event_log(
        context
    ) as events, tag_jobs(), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_tag)
        yield metrics
    jobs = [event for event in events if event["Event"] == "SparkListenerJobStart"]
    tagged_stage_ids = {
        stage_id
        for job in jobs
        if tag in job["Properties"].get("spark.job.tags", "")
        for stage_id in job["Stage IDs"]
    }
    for stage in (
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ):
        if stage["Stage ID"] in tagged_stage_ids:
            accumulators = {
                acc.get("Name"): acc["Value"] for acc in stage["Accumulables"]
            }
            metrics.read.append(
                accumulators.get("internal.metrics.input.recordsRead", 0)
            )
            metrics.shuffled.append(
                accumulators.get("internal.metrics.shuffle.write.recordsWritten", 0)
            )
            metrics.written.append(
                accumulators.get("internal.metrics.output.recordsWritten", 0)
            )
