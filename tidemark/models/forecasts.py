"""One-week-ahead forecasts of volatility and volatility regime, trained across all assets with MLlib.

To avoid look-ahead bias, features use only past data and models train only on rows whose outcome was known before the
cutoff date, so errors on later rows are out-of-sample. Features are quantized to a fixed-size grid. The training rows
can therefore be aggregated into a bounded table of counts in one pass, and the optimiser iterates over that table only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.functions.market import REGIME_BOUNDS, REGIMES
from tidemark.functions.statistics import clamp
from tidemark.operators import features

HORIZON_ROWS = 7
PROBABILITY_COLUMNS = {regime: f"p_{regime.lower()}" for regime in REGIMES}

# Avoids log(0) when a flat series has zero volatility.
_VOLATILITY_EPSILON = 1e-6


@dataclass(frozen=True)
class ForecastConfig:
    """Feature engineering parameters and the optimiser's iteration limit.

    Absolute returns are damped rather than clipped, so larger ones still weigh more. Above ``damping`` they grow only
    logarithmically, so that a single unit error does not dominate the monthly average.

    Features and the label are log differences. The grid has ``grid_steps`` steps up to ``trend_limit`` for trends and
    up to ``distance_limit`` for distances to a regime bound. Values beyond a limit are clamped to it.
    """

    damping: float = 0.1
    trend_limit: float = 1.5
    distance_limit: float = 0.5
    grid_steps: int = 10
    max_iterations: int = 100


@dataclass(frozen=True)
class Forecast:
    """The scored ``rows``, the fitted ``model`` (None without training rows), and the model and baseline errors."""

    rows: DataFrame
    model: Model | None
    error: float | None
    baseline_error: float | None
    converged: bool = True


def _log_volatility(volatility: Column) -> Column:
    return F.log(F.zeroifnull(volatility) + _VOLATILITY_EPSILON)


def _quantize(difference: Column, limit: float, steps: int) -> Column:
    step = limit / steps
    return F.rint(clamp(difference, -limit, limit) / step) * step


def _trend_features(settings: ForecastConfig) -> list[Column]:
    """Return the quantized log ratios of the weekly and all-time mean absolute returns to the monthly mean."""
    differences = [F.col(name) - F.col("month") for name in ("week", "ever")]
    return [
        _quantize(difference, settings.trend_limit, settings.grid_steps)
        for difference in differences
    ]


def _build_examples(
    risk: DataFrame, target_col: str, settings: ForecastConfig
) -> DataFrame:
    """Compute trailing return statistics, keeping rows where ``target_col`` is non-null now and at the horizon."""
    window = features.asset_window()
    abs_return = F.abs("log_return_1d")
    damped = settings.damping * F.asinh(abs_return / settings.damping)
    totals = {
        "moved": F.sum(damped),
        "moves": F.count(damped),
        "squared": F.sum(abs_return * abs_return),
        "returns": F.count(abs_return),
    }

    def rolling_mean(sum_col: str, count_col: str, n_rows: int) -> Column:
        return F.try_divide(
            *[
                F.col(name) - F.zeroifnull(F.lag(name, n_rows).over(window))
                for name in (sum_col, count_col)
            ]
        )

    return (
        risk.withColumns(
            {
                name: total.over(features.expanding_window())
                for name, total in totals.items()
            }
        )
        .select(
            "asset_id",
            "date",
            F.col(target_col).alias("current"),
            F.lead(target_col, HORIZON_ROWS).over(window).alias("outcome"),
            F.lead("date", HORIZON_ROWS).over(window).alias("outcome_date"),
            _log_volatility(
                rolling_mean("moved", "moves", features.SHORT_FRAME_ROWS)
            ).alias("week"),
            _log_volatility(
                rolling_mean("moved", "moves", features.LONG_FRAME_ROWS)
            ).alias("month"),
            _log_volatility(F.try_divide("moved", "moves")).alias("ever"),
            rolling_mean(
                "squared", "returns", features.LONG_FRAME_ROWS - HORIZON_ROWS
            ).alias("staying"),
        )
        .filter(F.isnotnull("current") & F.isnotnull("outcome"))
    )


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))


@contextmanager
def _materialize_grid_counts(counted: DataFrame) -> Iterator[DataFrame]:
    """Materialize the training row counts per grid cell for the duration of a fit.

    The aggregation keeps its full parallelism. Only the result, bounded by the grid size, is read as one partition.
    """
    with scratch.temporarily(counted) as grid_counts:
        yield _vectorize_features(grid_counts.coalesce(1))


def forecast_volatility(
    risk: DataFrame, cutoff: date, settings: ForecastConfig = ForecastConfig()
) -> Forecast:
    """Predict ``volatility_7d`` at the horizon for rows on or after ``cutoff``. The baseline is the current value.

    The model is log-linear and normalised by the last month's mean absolute return, so one fit covers assets of any
    volatility and targets the median, which minimises the mean absolute error.
    """
    examples = _build_examples(risk, "volatility_7d", settings).withColumn(
        "features", F.array(*_trend_features(settings))
    )
    examples = scratch.materialize(examples.drop("week", "ever", "staying"))
    label = clamp(
        _log_volatility(F.col("outcome")) - F.col("month"),
        -settings.trend_limit,
        settings.trend_limit,
    )
    train_groups = examples.filter(F.col("outcome_date") < cutoff).groupBy("features")
    with _materialize_grid_counts(
        train_groups.agg(F.avg(label).alias("label"), F.count("*").alias("count"))
    ) as grid_counts:
        estimator = LinearRegression(solver="normal", regParam=1e-4, weightCol="count")
        model = None if grid_counts.isEmpty() else estimator.fit(grid_counts)

    test_df = examples.filter(F.col("date") >= cutoff)
    predicted = F.col("current")
    if model:
        test_df = model.transform(_vectorize_features(test_df))
        predicted = F.greatest(
            F.exp(F.col("month") + F.col("prediction")) - _VOLATILITY_EPSILON,
            F.lit(0.0),
        )
    predictions = test_df.select("asset_id", "date", "outcome", "current", predicted)
    predictions = predictions.toDF("asset_id", "date", "actual", "naive", "predicted")
    errors = predictions.agg(
        *[
            F.avg(F.abs(F.col(name) - F.col("actual")))
            for name in ("predicted", "naive")
        ]
    ).first()
    return Forecast(predictions, model, *errors)


def _distances_to_bounds(settings: ForecastConfig) -> list[Column]:
    """Return the quantized log distance between the expected volatility one week ahead and each regime bound.

    Returns that will remain in the rolling window (``staying``) are already known. Future returns are assumed to match
    the last month's; the mean square of a zero-mean normal variable is pi/2 times its squared mean absolute value.
    """
    future_weight = HORIZON_ROWS / features.LONG_FRAME_ROWS
    variance = (1 - future_weight) * F.col(
        "staying"
    ) + future_weight * math.pi / 2 * F.exp(2 * F.col("month"))
    distances = [
        _log_volatility(F.sqrt(variance)) - math.log(bound) for bound in REGIME_BOUNDS
    ]
    return [
        _quantize(distance, settings.distance_limit, settings.grid_steps)
        for distance in distances
    ]


def _brier_score(probabilities: list[Column]) -> Column:
    one_hot = [(F.col("actual_regime") == regime).cast("int") for regime in REGIMES]
    return F.avg(
        sum(
            (probability - actual) ** 2
            for probability, actual in zip(probabilities, one_hot, strict=True)
        )
    )


def forecast_regime(
    risk: DataFrame, cutoff: date, settings: ForecastConfig = ForecastConfig()
) -> Forecast:
    """Predict regime probabilities at the horizon for rows on or after ``cutoff``, evaluated with the Brier score.

    The baseline always predicts the class priors of the training set.
    """
    feature_array = F.array(*_distances_to_bounds(settings), *_trend_features(settings))
    examples = _build_examples(risk, "volatility_regime", settings).withColumn(
        "features", feature_array
    )
    examples = scratch.materialize(examples.drop("week", "month", "ever", "staying"))
    # Declare all classes so that a regime absent from the training data still appears in the output.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(REGIMES)}}
    label = (F.array_position(F.lit(list(REGIMES)), F.col("outcome")) - 1.0).alias(
        "label", metadata=label_metadata
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1e-3,
        maxIter=settings.max_iterations,
        tol=1e-4,
        weightCol="count",
    )
    with _materialize_grid_counts(
        examples.filter(F.col("outcome_date") < cutoff)
        .groupBy("features", "outcome")
        .count()
    ) as grid_counts:
        class_counts = dict(grid_counts.groupBy("outcome").sum("count").collect())
        model = (
            estimator.fit(grid_counts.select("features", label, "count"))
            if class_counts
            else None
        )
    total = sum(class_counts.values())
    baseline = [
        F.lit(class_counts.get(regime, 0) / total if total else 1 / len(REGIMES))
        for regime in REGIMES
    ]

    test_df = examples.filter(F.col("date") >= cutoff)
    probabilities = baseline
    if model:
        test_df = model.transform(_vectorize_features(test_df)).withColumn(
            "probability", vector_to_array(F.col("probability"))
        )
        probabilities = [F.col("probability")[index] for index in range(len(REGIMES))]
    predictions = test_df.select(
        "asset_id", "date", "current", "outcome", *probabilities
    )
    predictions = predictions.toDF(
        "asset_id",
        "date",
        "current_regime",
        "actual_regime",
        *PROBABILITY_COLUMNS.values(),
    )
    scores = predictions.agg(
        _brier_score([F.col(name) for name in PROBABILITY_COLUMNS.values()]),
        _brier_score(baseline),
    ).first()
    return Forecast(
        predictions,
        model,
        *scores,
        not model or model.summary.totalIterations < settings.max_iterations,
    )
