"""Source DataFrames and lake builders shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.operators import curated, features, staging
from tidemark.operators.frames import union_all
from tidemark.plans import curate, layers, stage
from tidemark.session import run_concurrently
from tidemark.sources.inputs import Inputs
from tidemark.sources.lake import RAW, RAW_PRICES, RAW_SENTIMENT, Lake
from tidemark.sources.tables import (
    PERIOD,
    VERSION,
    AppendOnlyTable,
    HighWaterMarks,
    TableState,
    Table,
    TableSpec,
    WriteResult,
)

# Filters a RAW input to the rows of a single load.
Transform = Callable[[DataFrame], DataFrame]


class _InputTable(AppendOnlyTable):
    """A read-only RAW table that reads an input table in place, with one version per filter in ``loads``."""

    def __init__(
        self, inputs: Inputs, spec: TableSpec, loads: Sequence[Transform]
    ) -> None:
        super().__init__(
            inputs.spark, inputs.path(spec.name), spec, on_change=lambda: None
        )
        self._inputs, self._loads = inputs, loads

    def state(self) -> TableState:
        return TableState(version=len(self._loads), append_only=True)

    def read(self, *, bookkeeping: bool = False) -> DataFrame:
        return (
            self._current()
            if bookkeeping
            else union_all(self._parts(self._inputs.read(self.spec.name)))
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        return union_all(
            self._parts(self._inputs.stream(self.spec.name, files_per_batch))
        )

    def append(
        self,
        df: DataFrame,
        marks: HighWaterMarks | None = None,
        *,
        compact: bool = True,
    ) -> WriteResult:
        raise PermissionError(f"{self.path} is an input and is only read")

    def _current(self) -> DataFrame:
        versions = enumerate(self._parts(self._inputs.read(self.spec.name)), 1)
        return union_all(
            df.withColumns({VERSION: F.lit(version), PERIOD: self.period()})
            for version, df in versions
        )

    def _parts(self, df: DataFrame) -> list[DataFrame]:
        return [load_filter(df) for load_filter in self._loads]


@dataclass(frozen=True)
class _InputBackedLake(Lake):
    folder: str
    file_format: str
    loads: Sequence[Transform] = (lambda raw: raw,)

    def table(self, spec: TableSpec) -> Table | AppendOnlyTable:
        inputs = Inputs(self.spark, self.folder, self.file_format)
        return (
            _InputTable(inputs, spec, self.loads)
            if spec.layer == RAW
            else super().table(spec)
        )


class MarketData(Inputs):
    """Input tables and the DataFrames derived from them without writing to storage."""

    def raw_prices(self) -> DataFrame:
        return self.read("raw_prices")

    def raw_sentiment(self) -> DataFrame:
        return self.read("raw_sentiment")

    def raw_tables(self) -> dict[str, DataFrame]:
        return {"raw_prices": self.raw_prices(), "raw_sentiment": self.raw_sentiment()}

    def ticks(self) -> DataFrame:
        return self.read("trade_ticks")

    def prices(self, through: str = staging.PRICE_PRECEDENCE[-1]) -> DataFrame:
        """Return staged prices with the columns in ``staging.price_precedence(through)``."""
        return staging.stage_prices(self.raw_prices(), through)

    def closes(self) -> DataFrame:
        return self.prices(through="close")

    def sentiment(self) -> DataFrame:
        return staging.stage_sentiment(self.raw_sentiment())

    def risk(self) -> DataFrame:
        """Return staged closing prices with returns, rolling volatility, drawdown and regime."""
        return features.with_risk(self.closes())

    def assets(self) -> DataFrame:
        """Return the asset dimension, with one row per asset."""
        return curated.current_assets(curated.label_spans(self.prices()))

    def mart(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        return curated.volatility_mart(
            self.prices(), self.sentiment(), start_date, end_date
        )

    def new_lake(self) -> Lake:
        """Create an empty lake in the shared checkpoint folder."""
        return Lake(self.spark, scratch.new_folder(self.spark, "lake"))

    def loaded_lake(self) -> Lake:
        """Create a lake with a copy of the RAW input tables, for jobs that append to them."""
        lake = self.new_lake()
        layers.import_history(lake, self)
        return lake

    def load_into(self, lake: Lake, load_filter: Transform) -> None:
        """Append the rows of both RAW inputs selected by ``load_filter`` to the lake, simulating a single load."""

        def append(spec: TableSpec) -> None:
            lake.table(spec).append(load_filter(self.read(spec.name)), compact=False)

        run_concurrently(
            self.spark, lambda: append(RAW_PRICES), lambda: append(RAW_SENTIMENT)
        )

    def lake_over_inputs(self) -> Lake:
        """Create a lake that reads the RAW input tables in place, for jobs that only read them."""
        return _InputBackedLake(
            self.spark,
            scratch.new_folder(self.spark, "lake"),
            self.folder,
            self.file_format,
        )

    def lake_after_each(self, *loads: Transform) -> Iterator[Lake]:
        """Yield successive views of one ``lake_over_inputs``, each exposing one more of the ``loads`` in RAW."""
        lake = self.lake_over_inputs()
        return (replace(lake, loads=loads[: i + 1]) for i in range(len(loads)))

    def built_lake(self, now: datetime, *, per_label: bool = False) -> Lake:
        """Create an input-backed lake and build its staged and curated layers."""
        lake = self.lake_over_inputs()
        stage.refresh_all(lake, now)
        curate.build_models(lake, now, per_label=per_label)
        return lake
