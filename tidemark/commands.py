"""CLI command handlers. Each handler's parameters become its options, and its docstring becomes its help text."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.analytics import intraday
from tidemark.operators import curated
from tidemark.plans import (
    checks,
    csv_run,
    curate,
    daily,
    layers,
    loads,
    manual,
    publish,
    recovery,
    serve,
    stage,
    train,
)
from tidemark.quality.verdict import Verdict, require_passed
from tidemark.queries.catalog import QUERIES
from tidemark.serving.dashboard import Selection
from tidemark.sources.demo import generate_demo_prices, generate_demo_sentiment
from tidemark.sources.inputs import Inputs
from tidemark.sources.lake import (
    ASSET_FEATURES,
    CURATED,
    RAW_PRICES,
    RAW_SENTIMENT,
    Lake,
)
from tidemark.streaming import landing, prices, regimes, sentiment, trades
from tidemark.streaming.runner import Pace

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}

MODELS = {
    "volatility_forecast": train.train_volatility_forecast,
    "regime_forecast": train.train_regime_forecast,
}
# Streaming jobs read either the lake's RAW tables or landed input files.
RAW_STREAMS: dict[str, Callable[[Lake, Pace], None]] = {
    "stage-prices": prices.stage_prices,
    "ingest-monitor": prices.monitor_ingest,
    "regime-state": regimes.track_regimes,
    "sentiment-join": sentiment.join_sentiment,
}
INPUT_STREAMS: dict[str, Callable[[Lake, Inputs, Pace], None]] = {
    "landing-to-mart": landing.landing_to_mart,
    "ingest-prices": prices.ingest_prices,
    "hourly-bars": trades.build_hourly_bars,
    "trading-sessions": trades.track_sessions,
    "drawdown-alerts": lambda lake, inputs, trigger: trades.raise_drawdown_alerts(
        lake, inputs, lake.staged_prices(), trigger
    ),
}
# Views derived from streaming output tables, keyed by SQL view name.
STREAM_VIEWS = {
    "regime_state": regimes.current_regimes,
    "sentiment_pairs": sentiment.current_pairs,
    "trading_sessions": trades.current_sessions,
}


def command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _handle_quality_result(
    lake: Lake, suite_result: Verdict, now: datetime, enforce: bool
) -> None:
    checks.record_results(lake, [suite_result], now)
    if enforce:
        require_passed(suite_result)


@command
def init(lake: Lake) -> DataFrame:
    """Create any missing layers, tables and views, then list the lake's objects."""
    layers.set_up(lake)
    return layers.list_objects(lake)


@command
def import_history(lake: Lake, inputs: Inputs) -> None:
    """Import existing RAW tables into the lake."""
    layers.import_history(lake, inputs)


@command
def daily_run(lake: Lake, inputs: Inputs, now: datetime, enforce: bool = False) -> None:
    """Run the daily pipeline: ingest, validate, stage, build and test. Rerun to resume an interrupted run."""
    daily.daily_run(lake, inputs, now, enforce=enforce)


@command
def manual_load(lake: Lake, inputs: Inputs, now: datetime) -> None:
    """Backfill prices and sentiment and rebuild every layer without cleaning."""
    manual.run_manual_load(lake, inputs, now)


@command
def csv_batch(
    lake: Lake,
    results: str,
    now: datetime,
    prices_csv: str | None = None,
    sentiment_csv: str | None = None,
) -> None:
    """Stage RAW CSV exports (from this lake by default), compute features and write both CSV files and tables."""
    if prices_csv and sentiment_csv:
        csv_run.run_csv_pipeline(lake, prices_csv, sentiment_csv, results, now)
    elif prices_csv or sentiment_csv:
        raise ValueError(
            "give both exports, or neither to export the lake's RAW tables"
        )
    else:
        csv_run.run_csv_pipeline_from_raw(lake, results, now)


@command
def export_raw(lake: Lake, results: str) -> None:
    """Export both RAW tables as CSV, overwriting any previous export."""
    csv_run.export_raw(lake, results)


@command
def ingest_prices(
    lake: Lake, inputs: Inputs, now: datetime, enforce: bool = False
) -> None:
    """Append new daily price API responses to RAW and run the null-check gate."""
    loads.load_prices(lake, inputs)
    _handle_quality_result(
        lake, checks.run_load_gate(lake, RAW_PRICES, now), now, enforce
    )


@command
def ingest_sentiment(
    lake: Lake, inputs: Inputs, now: datetime, enforce: bool = False
) -> None:
    """Append new sentiment API responses to RAW and run the null-check gate."""
    loads.load_sentiment(lake, inputs)
    _handle_quality_result(
        lake, checks.run_load_gate(lake, RAW_SENTIMENT, now), now, enforce
    )


@command
def ingest_trades(lake: Lake, inputs: Inputs) -> None:
    """Aggregate exchange trades into daily bars and append them to RAW."""
    loads.load_trade_bars(lake, inputs.read("trade_ticks"))


@command
def backfill(lake: Lake, inputs: Inputs) -> None:
    """Backfill RAW with one year of history for the manually tracked assets."""
    loads.backfill_prices(lake, inputs)


@command
def stage_prices(lake: Lake, now: datetime, as_delivered: bool = False) -> None:
    """Rebuild staged prices from RAW."""
    stage.refresh_prices(lake, now, clean=not as_delivered)


@command
def stage_sentiment(lake: Lake, now: datetime, as_delivered: bool = False) -> None:
    """Rebuild staged sentiment from RAW."""
    stage.refresh_sentiment(lake, now, clean=not as_delivered)


@command
def merge_loads(lake: Lake, now: datetime) -> None:
    """Merge pending monthly RAW loads into staged prices."""
    stage.merge_pending_loads(lake, now)


@command
def audit(lake: Lake) -> DataFrame:
    """Reconcile all RAW price rows and quarantine the rejected ones."""
    return stage.audit_raw_prices(lake)


@command
def rollback(lake: Lake, batch_id: str, now: datetime) -> DataFrame:
    """Roll back a faulty batch from staged prices."""
    return stage.roll_back_batch(lake, batch_id, now)


@command
def recover(lake: Lake, now: datetime) -> DataFrame:
    """Detect batches with the wrong currency or unit, roll them back and repair every layer."""
    return recovery.roll_back_faulty_batches(lake, now)


@command
def stage_trades(lake: Lake, inputs: Inputs) -> None:
    """Rebuild staged trades, quarantining invalid records and price outliers."""
    stage.refresh_trades(lake, inputs.read("trade_ticks"))


@command
def catch_up(lake: Lake, now: datetime) -> None:
    """Incrementally refresh the staged, dimension and fact tables to reflect new RAW data and rollbacks."""
    stage.catch_up(lake, now)
    curate.refresh_incremental(lake, now)


@command
def feature_history(lake: Lake) -> None:
    """Rebuild the point-in-time feature history, as of each morning."""
    curate.build_feature_history(lake)


@command
def publish_tables(lake: Lake, location: str, database: str) -> DataFrame:
    """Publish the staged and curated tables as plain Parquet and to the SQL catalog, then report control totals."""
    target = publish.Publication(location, database)
    publish.publish(lake, target)
    return publish.control_totals(lake.spark, target)


@command
def features(lake: Lake, since: datetime | None = None) -> None:
    """Rebuild the wide fact table. With --since, refresh only the rows affected by later loads and rollbacks."""
    if since is None:
        curate.build_features(lake, lake.staged_prices(), lake.staged_sentiment())
    else:
        curate.refresh_features(
            lake, lake.staged_prices, lake.staged_sentiment(), since
        )


@command
def build(
    lake: Lake, now: datetime, per_label: bool = False, enforce: bool = False
) -> None:
    """Rebuild the dimension, fact and mart models, then run the data tests."""
    curate.build_models(lake, now, per_label=per_label)
    data_tests(lake, now, enforce)


@command
def merge_dimension(lake: Lake, now: datetime) -> None:
    """Upsert staged assets into the dimension table."""
    curate.merge_dimension(
        lake, curated.current_assets(curated.label_spans(lake.staged_prices())), now
    )


@command
def merge_fact(lake: Lake, now: datetime) -> None:
    """Upsert staged prices into the fact table."""
    curate.merge_fact(lake, lake.staged_prices(), lake.staged_sentiment(), now)


@command
def liquidity(lake: Lake, inputs: Inputs) -> None:
    """Rebuild the liquidity mart."""
    ticks = inputs.read("trade_ticks")
    curate.build_liquidity(
        lake, ticks, intraday.filter_to_traded_days(lake.staged_prices(), ticks)
    )


@command
def data_tests(lake: Lake, now: datetime, enforce: bool = False) -> None:
    """Run the data tests on the stored models."""
    _handle_quality_result(lake, checks.run_data_tests(lake, now), now, enforce)


@command
def gates(
    lake: Lake, now: datetime, strict: bool = False, enforce: bool = False
) -> None:
    """Run the daily quality gates."""
    _handle_quality_result(
        lake, checks.run_quality_gates(lake, now, strict=strict), now, enforce
    )


@command
def verify(lake: Lake) -> DataFrame:
    """Report row counts for every object populated by a full build."""
    return layers.verify_row_counts(lake)


@command
def dashboard(
    lake: Lake,
    symbols: list[str] | None = None,
    first: date | None = None,
    last: date | None = None,
    demo: bool = False,
) -> DataFrame:
    """Refresh the data for every dashboard panel and show the KPIs."""
    selection = Selection(symbols, first, last)
    if demo:
        panels = serve.refresh_from_staged(
            lake,
            generate_demo_prices(lake.spark),
            generate_demo_sentiment(lake.spark),
            selection,
        )
    else:
        panels = serve.refresh_from_curated(lake, selection)
    return panels["headline_figures"]


@command
def forecast(lake: Lake, model: str, cutoff: date) -> None:
    """Train a forecast model on the wide fact table, save it and write its predictions to the curated layer."""
    lake.publish(
        CURATED, model, MODELS[model](lake, lake.read(ASSET_FEATURES), cutoff).rows
    )


@command
def learn_states(lake: Lake) -> None:
    """Train the hidden market state model and write the state per asset and date to the curated layer."""
    lake.publish(
        CURATED,
        "market_states",
        train.train_state_model(lake, lake.staged_prices(), lake.staged_sentiment()),
    )


@command
def score_anomalies(lake: Lake) -> None:
    """Train the anomaly detection model and write the score per asset and date to the curated layer."""
    lake.publish(
        CURATED,
        "anomaly_scores",
        train.score_anomalies(lake, lake.staged_prices(), lake.staged_sentiment()),
    )


@command
def stream(
    lake: Lake,
    job: str,
    inputs: Inputs | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    if job in RAW_STREAMS:
        RAW_STREAMS[job](lake, Pace(every, files_per_batch))
    elif inputs:
        INPUT_STREAMS[job](lake, inputs, Pace(every, files_per_batch))
    else:
        raise ValueError(f"{job} needs the folder of inputs")


@command
def folders(lake: Lake) -> DataFrame:
    """List each table's active and obsolete data folders."""
    return layers.list_data_folders(lake)


@command
def sql(lake: Lake, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the lake."""
    lake.register_views()
    for name, build_view in STREAM_VIEWS.items():
        build_view(lake).createOrReplaceTempView(name)
    return lake.spark.sql(statement)


@command
def query(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Run a predefined query against a folder of Parquet inputs."""
    return QUERIES[name](spark, folder)


@command
def list_queries() -> None:
    """List the predefined queries and their descriptions."""
    for name, function in QUERIES.items():
        print(f"{name}: {function.__doc__}")
