"""Stream landed API responses through RAW and STAGED into the dimension table, fact table and mart.

Each layer reads from the upstream layer and tracks its progress with a high-water mark. A micro-batch replayed after
a restart therefore only updates the layers that had not been committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import utc_now
from tidemark.operators.frames import prepend_literals, union_all
from tidemark.operators.ingest import DAILY
from tidemark.plans import checks, curate, loads, stage
from tidemark.quality.verdict import Verdict
from tidemark.session import run_concurrently
from tidemark.sources.inputs import INPUT_SCHEMAS, Inputs
from tidemark.sources.lake import RAW_PRICES, RAW_SENTIMENT, Lake
from tidemark.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, run_stream

_FEEDS = ("price_payloads", "sentiment_payloads")


def landing_to_mart(lake: Lake, inputs: Inputs, pace: Pace = AVAILABLE_NOW) -> None:
    """Sync all layers with RAW, then update them as daily responses land. Null gates are recorded but non-blocking."""

    def refresh_downstream() -> None:
        stage.catch_up(lake, utc_now())
        curate.refresh_incremental(lake, utc_now())

    def load_prices(responses: DataFrame) -> Verdict:
        loads.load_price_responses(lake, responses, inputs, DAILY)
        return checks.run_null_gate(
            RAW_PRICES, loads.read_rows_for_responses(lake, RAW_PRICES, responses)
        )

    def load_sentiment(responses: DataFrame) -> Verdict:
        loads.load_sentiment_responses(lake, responses)
        return checks.run_null_gate(
            RAW_SENTIMENT, loads.read_rows_for_responses(lake, RAW_SENTIMENT, responses)
        )

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(lake.table(checks.CHECK_RESULTS)):
            prices, sentiment = (
                _select_feed_responses(feed, batch.rows) for feed in _FEEDS
            )
            check_results = run_concurrently(
                lake.spark,
                lambda: load_prices(prices),
                lambda: load_sentiment(sentiment),
            )
            checks.record_results(lake, check_results, utc_now(), batch.mark)
        refresh_downstream()

    stage.partition_by_day(lake)
    refresh_downstream()
    payloads = union_all(
        prepend_literals(inputs.stream(feed, pace.files_per_batch), feed=feed)
        for feed in _FEEDS
    )
    run_stream(
        lake,
        "landing_to_mart",
        payloads.filter(F.col("job_name") == DAILY.name),
        process_batch,
        pace,
    )


def _select_feed_responses(feed: str, payloads: DataFrame) -> DataFrame:
    return payloads.filter(F.col("feed") == feed).select(INPUT_SCHEMAS[feed].names)
