"""Train the models and persist them or their fitted parameters."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from tidemark.models import anomalies, forecasts, hidden_states
from tidemark.sources.lake import CURATED, Lake

log = logging.getLogger(__name__)

MODELS_DIR = "_models"


def _save_forecast(
    lake: Lake, name: str, metric_name: str, forecast: forecasts.Forecast
) -> forecasts.Forecast:
    if forecast.model is not None:
        path = lake.new_folder(MODELS_DIR, name)
        forecast.model.save(path)
        log.info("%s saved in %s", name, path)
    if not forecast.converged:
        log.warning("%s: the optimiser stopped before it had converged", name)
    log.info(
        "%s: %s %s, baseline %s",
        name,
        metric_name,
        forecast.error,
        forecast.baseline_error,
    )
    return forecast


def train_volatility_forecast(
    lake: Lake, risk: DataFrame, cutoff: date
) -> forecasts.Forecast:
    """Train on outcomes before ``cutoff``, save the model, and log its MAE against the naive baseline."""
    return _save_forecast(
        lake,
        "volatility_forecast",
        "mean absolute error",
        forecasts.forecast_volatility(risk, cutoff),
    )


def train_regime_forecast(
    lake: Lake, risk: DataFrame, cutoff: date
) -> forecasts.Forecast:
    """Train on outcomes before ``cutoff``, save the model, and log its Brier score against the base-rate baseline."""
    return _save_forecast(
        lake, "regime_forecast", "Brier score", forecasts.forecast_regime(risk, cutoff)
    )


def train_state_model(lake: Lake, prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Fit the hidden-state model, write its parameters to ``state_switching``, and label every asset-day."""
    observations = hidden_states.build_observations(prices, sentiment)
    model = hidden_states.fit_states(observations)
    lake.publish(CURATED, "state_switching", model.parameters(lake.spark).coalesce(1))
    return hidden_states.label_states(observations, model)


def score_anomalies(lake: Lake, prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Fit the anomaly baseline, write its parameters to ``normal_behaviour``, and score every asset-day."""
    signals = anomalies.daily_signals(prices, sentiment)
    baseline = anomalies.fit_baseline(signals)
    lake.publish(
        CURATED, "normal_behaviour", baseline.parameters(lake.spark).coalesce(1)
    )
    return anomalies.score_days(signals, baseline)
