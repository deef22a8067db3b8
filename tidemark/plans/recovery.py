"""Detect batches in the wrong currency or unit, roll them back and repair all downstream layers."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.plans import curate, stage
from tidemark.quality import lineage
from tidemark.sources.lake import OPS, RAW_PRICES, Lake

log = logging.getLogger(__name__)


def roll_back_faulty_batches(lake: Lake, now: datetime) -> DataFrame:
    """Classify all batches, roll back the faulty ones and return the changes with their ``shift``.

    The classification is written to ``batch_verdicts`` and depends only on RAW, which is not modified. Rerunning after
    an interruption therefore gives the same classification and completes the repair.
    """
    with scratch.temporarily(
        lineage.restatement_ratios(lake.read(RAW_PRICES))
    ) as ratios:
        classified_batches = lake.publish(
            OPS, "batch_verdicts", lineage.classify_batches(ratios)
        ).rows
    faulty_batches = classified_batches.filter("faulty").select(
        F.col("_batch_id").alias("withdrawn_batch_id"), "shift"
    )
    shifts_by_batch = dict(faulty_batches.collect())
    log.info("faulty batches and their shifts: %s", shifts_by_batch or "none")
    changes = stage.roll_back_batches(lake, shifts_by_batch, now)
    curate.refresh_incremental(lake, now)
    return changes.join(faulty_batches, "withdrawn_batch_id")
