"""Validate models against NumPy reference implementations, held-out data and synthetic ground truth."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from tests.compare import run_named_sql
from tests.made_up import (
    closes,
    day,
    make_input_df,
    make_sentiment_row,
    price,
    write_inputs,
)
from tidemark.functions.market import REGIMES
from tidemark.models import forecasts, hidden_states, segments
from tidemark.operators import features
from tidemark.operators.frames import small_frame
from tidemark.plans import train
from tidemark.queries import defaults, learning
from tidemark.queries.market_data import MarketData
from tidemark.schemas import build_schema

CUTOFF = defaults.TRAINING_CUTOFF
KEY_COLUMNS = ["asset_id", "date"]


@pytest.fixture(params=["sample_folder", "messy_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_expected_features(folder) -> pd.DataFrame:
    return (
        run_named_sql("compute_features", folder)
        .to_pandas()
        .sort_values(KEY_COLUMNS, ignore_index=True)
    )


def to_pandas(df, sort_by) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(sort_by, ignore_index=True)


def build_labelled_split(folder, column):
    """Return the train and test sets, with ``label`` set to the column's value seven rows ahead for each asset."""
    fact = compute_expected_features(folder)
    future = fact.groupby("asset_id")[[column, "date"]].shift(-7)
    labelled = fact.assign(label=future[column], label_date=future.date).dropna(
        subset=[column, "label"]
    )
    return (
        labelled[labelled.label_date < CUTOFF],
        labelled[labelled.date >= CUTOFF].reset_index(),
    )


def get_saved_model_path(lake, name) -> str:
    (path,) = Path(lake.path(train.MODELS_DIR, name)).iterdir()
    return str(path)


def test_volatility_forecast_beats_naive_baseline_on_holdout(spark, lake, folder):
    forecast = train.train_volatility_forecast(
        lake, MarketData(spark, folder).risk(), CUTOFF
    )
    result, (_, expected) = to_pandas(forecast.rows, KEY_COLUMNS), build_labelled_split(
        folder, "volatility_7d"
    )
    assert result[KEY_COLUMNS].equals(expected[KEY_COLUMNS])
    np.testing.assert_allclose(
        result[["actual", "naive"]], expected[["label", "volatility_7d"]], atol=1e-12
    )
    assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()
    errors = [
        (result[name] - result.actual).abs().mean() for name in ("predicted", "naive")
    ]
    assert [forecast.error, forecast.baseline_error] == pytest.approx(errors)
    assert errors[0] <= 0.97 * errors[1]
    assert (
        LinearRegressionModel.load(
            get_saved_model_path(lake, "volatility_forecast")
        ).intercept
        == forecast.model.intercept
    )


def test_regime_forecast_beats_base_rates_on_holdout(spark, lake, folder):
    forecast = train.train_regime_forecast(
        lake, MarketData(spark, folder).risk(), CUTOFF
    )
    result, (training, expected) = to_pandas(
        forecast.rows, KEY_COLUMNS
    ), build_labelled_split(folder, "volatility_regime")
    assert result[KEY_COLUMNS].equals(expected[KEY_COLUMNS]) and list(
        result.actual_regime
    ) == list(expected.label)
    probabilities = result[list(forecasts.PROBABILITY_COLUMNS.values())].to_numpy()
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(1), 1)
    one_hot_labels = result.actual_regime.to_numpy()[:, None] == np.array(REGIMES)
    base_rates = np.array([(training.label == regime).mean() for regime in REGIMES])
    brier_scores = [
        ((predicted - one_hot_labels) ** 2).sum(1).mean()
        for predicted in (probabilities, base_rates)
    ]
    assert [forecast.error, forecast.baseline_error] == pytest.approx(brier_scores)
    assert brier_scores[0] <= 0.9 * brier_scores[1] and forecast.converged
    assert LogisticRegressionModel.load(
        get_saved_model_path(lake, "regime_forecast")
    ).numClasses == len(REGIMES)


@pytest.mark.parametrize(
    "predict", [forecasts.forecast_volatility, forecasts.forecast_regime]
)
def test_forecasts_have_no_lookahead_bias(spark, predict):
    prices = np.exp(np.random.default_rng(1).normal(0, 0.03, 120))

    def get_predictions(values):
        df = predict(
            features.with_risk(
                make_input_df(spark, "raw_prices", closes("abc", values))
            ),
            day(60),
        ).rows
        return to_pandas(df.where(df.date < day(90)), KEY_COLUMNS).iloc[:, 4:]

    np.testing.assert_allclose(
        get_predictions(prices),
        get_predictions([*prices[:90], *prices[90:] ** 4]),
        atol=1e-9,
    )


def test_forecasts_fall_back_without_training_data_and_handle_constant_prices(spark):
    risk_df = features.with_risk(
        make_input_df(spark, "raw_prices", closes("abc", [1] * 40))
    )
    early_cutoff = date(2000, 1, 1)
    fallback_rows = forecasts.forecast_volatility(risk_df, early_cutoff).rows.collect()
    assert {row.predicted == row.naive for row in fallback_rows} == {True}
    assert {
        row[4:]
        for row in forecasts.forecast_regime(risk_df, early_cutoff).rows.collect()
    } == {(0.25,) * 4}
    assert forecasts.forecast_volatility(risk_df, day(20)).error == pytest.approx(
        0, abs=1e-6
    )
    assert forecasts.forecast_regime(risk_df, day(20)).error == pytest.approx(
        0, abs=1e-6
    )


def test_return_model_matches_numpy_least_squares(spark, folder):
    fact = compute_expected_features(folder)
    targets = fact[KEY_COLUMNS].assign(
        date=fact.date - timedelta(days=1), target=fact.log_return_1d
    )
    samples = fact.merge(targets, on=KEY_COLUMNS).dropna(
        subset=["fear_greed", "volatility_regime"]
    )
    fits = {
        row.volatility_regime: row[1:]
        for row in learning.sentiment_return_model(spark, folder).collect()
    }
    assert set(fits) == set(samples.volatility_regime)
    for regime, group in samples.groupby("volatility_regime"):
        design = np.column_stack(
            [
                np.ones(len(group)),
                group.fear_greed / 100,
                group.log_return_1d,
                group.volatility_30d,
            ]
        )
        coefficients = np.linalg.lstsq(design, group.target)[0]
        expected = [
            *coefficients,
            np.sqrt(np.mean((design @ coefficients - group.target) ** 2)),
        ]
        assert fits[regime] == pytest.approx(
            (len(group), *(expected if len(group) >= 30 else [None] * 5)), abs=1e-9
        )


@pytest.mark.parametrize(
    "values",
    [(50, 50), (20, 80)],
    ids=["constant sentiment", "sentiment mirrors the return"],
)
def test_return_model_is_null_for_collinear_features(spark, tmp_path, values):
    sentiment = [
        make_sentiment_row(day(offset), values[offset % 2]) for offset in range(80)
    ]
    folder = write_inputs(
        tmp_path, raw_prices=closes("abc", [1, 2] * 40), raw_sentiment=sentiment
    )
    assert learning.sentiment_return_model(spark, folder).collect() == [
        ("EXTREME", 77, *[None] * 5)
    ]


def reference_garch(returns, alpha, beta):
    mean_square = np.mean(returns**2)
    variance = mean_square + 0 * alpha
    log_likelihood = 0.0
    for value in returns:
        log_likelihood = log_likelihood - 0.5 * (np.log(variance) + value**2 / variance)
        variance = (1 - alpha - beta) * mean_square + alpha * value**2 + beta * variance
    return log_likelihood, np.sqrt(variance)


def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(spark, folder):
    series = {
        asset: group.dropna().to_numpy()
        for asset, group in compute_expected_features(folder)
        .groupby("asset_id")
        .log_return_1d
    }
    fits = learning.garch_volatility_fit(spark, folder).collect()
    assert {fit.asset_id for fit in fits} == {
        asset for asset, r in series.items() if len(r) >= 100 and r.any()
    }
    grid = (
        np.array([(a, b) for a in range(21) for b in range(21) if a + b < 20]).T * 0.05
    )
    for fit in fits:
        returns = series[fit.asset_id]
        assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.returns, fit.mean_square) == (
            len(returns),
            pytest.approx(np.mean(returns**2)),
        )
        assert (fit.log_likelihood, fit.next_volatility) == pytest.approx(
            reference_garch(returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert fit.log_likelihood >= reference_garch(returns, *grid)[0].max() - 1e-9


def test_market_factor_matches_first_singular_vector(scattered, folder):
    returns = run_named_sql("quarter_returns", folder).to_pandas()
    matrix = returns.pivot(index="date", columns="asset_id", values="log_return_1d")
    matrix = matrix.loc[:, (matrix.count() >= 30) & (matrix.nunique() > 1)]
    _, singular_values, singular_vectors = np.linalg.svd(
        ((matrix - matrix.mean()) / matrix.std()).fillna(0)
    )
    actual = to_pandas(learning.market_factor(scattered, folder), "asset_id")
    assert (
        dict(zip(actual.asset_id, actual.returns, strict=True))
        == matrix.count().to_dict()
    )
    np.testing.assert_allclose(
        actual.loading,
        singular_vectors[0] * np.sign(singular_vectors[0].sum()),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual.explained_share, singular_values[0] ** 2 / np.sum(singular_values**2)
    )


def test_asset_clusters_are_compact_converged_and_ordered_by_volatility(spark, folder):
    assets = (
        compute_expected_features(folder)
        .dropna(subset="volatility_regime")
        .groupby("asset_id")
    )
    expected = assets[["volatility_30d", "max_drawdown_30d"]].median()
    expected["up_share"] = assets.return_1d.agg(lambda returns: (returns > 0).mean())
    actual = to_pandas(learning.cluster_assets(spark, folder), "asset_id")
    profile_features = actual[list(segments.PROFILE_FEATURES)]
    np.testing.assert_allclose(
        profile_features, expected[assets.size() >= 30], atol=1e-12
    )
    scaled_features = (
        profile_features - profile_features.mean()
    ) / profile_features.std(ddof=0)
    centroids = scaled_features.groupby(actual.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.median_volatility.is_monotonic_increasing
    )
    assert (squared_distances.argmin(1) == actual.cluster).mean() >= 0.99
    assert squared_distances.min(1).sum() <= 0.7 * (scaled_features**2).to_numpy().sum()


@pytest.mark.parametrize(
    "levels", [[0.1], [0.2, 0.1], [0.1, 0.1000001, 0.1000002, 50.0]]
)
def test_few_distinct_profiles_get_separate_clusters(spark, levels):
    rows = [(level, -0.1, 0.5) for level in [levels[0]] * 200 + levels]
    profiles_df = small_frame(
        spark, rows, build_schema(**dict.fromkeys(segments.PROFILE_FEATURES, "double"))
    )
    actual_df = (
        segments.with_cluster(profiles_df)
        .select("cluster", "median_volatility")
        .distinct()
    )
    assert sorted(actual_df.collect()) == list(enumerate(sorted(levels)))


def test_hmm_recovers_synthetic_regimes_and_sentiment_dependent_transitions(
    scattered, tmp_path
):
    rng = np.random.default_rng(2)
    fear_mask = np.arange(300) // 25 % 2 == 0
    rows, true_states = [], []
    for asset in range(30):
        is_volatile = [False]
        for is_fear_day in fear_mask[1:]:
            is_volatile.append(
                rng.random()
                < (0.95 if is_volatile[-1] else 0.10 if is_fear_day else 0.01)
            )
        rows += closes(
            f"a{asset:02}",
            np.exp(
                np.cumsum(rng.standard_t(5, 300) * np.where(is_volatile, 0.06, 0.01))
            ),
        )
        true_states += is_volatile
    sentiment = [
        make_sentiment_row(day(offset), 10 if is_fear_day else 90)
        for offset, is_fear_day in enumerate(fear_mask)
    ]
    data = MarketData(
        scattered, write_inputs(tmp_path, raw_prices=rows, raw_sentiment=sentiment)
    )
    observations = hidden_states.build_observations(data.closes(), data.sentiment())
    model = hidden_states.fit_states(observations, states=2, tolerance=1e-5)
    assert (
        to_pandas(hidden_states.label_states(observations, model), KEY_COLUMNS).state
        == true_states
    ).mean() > 0.93
    assert model.scale == pytest.approx([0.01, 0.06], rel=0.1)
    fear_transition_prob, _, greed_transition_prob, _ = model.switching[:, 0, 1]
    assert (fear_transition_prob, greed_transition_prob) == (
        pytest.approx(0.10, abs=0.03),
        pytest.approx(0.01, abs=0.01),
    )


def test_permanent_single_day_and_multi_day_crashes_get_highest_volatility_state(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    returns = {
        f"a{n}": rng.normal(0, (0.008, 0.02, 0.04, 0.08)[n % 4], 200) for n in range(16)
    }
    returns["a0"][100], returns["a4"][100:105] = np.log(0.4), np.log(0.4)
    rows = [
        row
        for asset, asset_returns in returns.items()
        for row in closes(asset, np.exp(np.cumsum(asset_returns)))
    ]
    labels_df = learning.learned_regimes(spark, write_inputs(tmp_path, raw_prices=rows))
    states = to_pandas(labels_df, KEY_COLUMNS).set_index(KEY_COLUMNS).state
    assert {
        states["a0", day(100)],
        *(states["a4", day(offset)] for offset in range(100, 105)),
    } == {3}
    assert (states["a0"] == 0).mean() > 0.9 and (states["a3"] == 3).mean() > 0.9


def test_models_report_non_convergence_at_iteration_limit(
    spark, lake, messy_folder, caplog
):
    data = MarketData(spark, messy_folder)
    observations = hidden_states.build_observations(data.closes(), data.sentiment())
    assert (
        not hidden_states.fit_states(observations, max_passes=1).converged
        and "did not converge" in caplog.text
    )
    assert hidden_states.fit_states(observations, tolerance=1.0).converged
    assert not forecasts.forecast_regime(
        data.risk(), CUTOFF, forecasts.ForecastConfig(max_iterations=1)
    ).converged


def test_volatility_forecast_increases_with_crash_size_and_leaves_one_scratch_table(
    own_scratch, tmp_path
):
    rng = np.random.default_rng(5)
    base_prices = np.exp(np.cumsum(rng.normal(0, 0.02, 120)))
    crash_factors = {"a": 1.0, "b": 0.4, "c": 0.01}
    price_paths = {
        asset: base_prices * np.where(np.arange(120) < 100, 1, factor)
        for asset, factor in crash_factors.items()
    }
    # The other assets exhibit volatility clustering, so the model learns that recent returns are predictive.
    volatilities = np.repeat(rng.choice([0.01, 0.03, 0.09], (20, 4)), 30, axis=1)
    price_paths |= {
        f"other{n}": np.exp(np.cumsum(rng.normal(0, sigma)))
        for n, sigma in enumerate(volatilities)
    }
    prices_df = make_input_df(
        own_scratch,
        "raw_prices",
        [row for asset, path in price_paths.items() for row in closes(asset, path)],
    )
    df = forecasts.forecast_volatility(features.with_risk(prices_df), day(90)).rows
    predicted = to_pandas(
        df.where((df.date == day(101)) & df.asset_id.isin(*crash_factors)), KEY_COLUMNS
    ).predicted
    assert (predicted.diff()[1:] > 0).all() and predicted[1] > 1.5 * predicted[0]
    assert len(list(tmp_path.iterdir())) == 1


def test_every_asset_day_has_hidden_state_and_anomaly_score(spark, folder):
    keys = compute_expected_features(folder)[KEY_COLUMNS]
    states = to_pandas(learning.learned_regimes(spark, folder), KEY_COLUMNS)
    assert (
        states[KEY_COLUMNS].equals(keys)
        and states.state_probability.between(0.25, 1).all()
    )
    assert states.groupby("state").state_volatility.first().is_monotonic_increasing
    scores = to_pandas(learning.market_anomaly_scores(spark, folder), KEY_COLUMNS)
    assert scores[KEY_COLUMNS].equals(keys) and np.isfinite(scores.anomaly_score).all()


def test_injected_anomalies_are_flagged_with_correct_main_signal(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = {}
    for asset in range(10):
        for offset, close in enumerate(
            np.exp(np.cumsum(rng.normal(0, 0.005 * (asset + 1), 200)))
        ):
            amounts = {
                "volume": close * rng.lognormal(9, 0.2),
                "market_cap": close * 1e6,
            }
            rows[asset, offset] = price(f"a{asset}", day(offset), close, **amounts)
    rows[0, 199] |= {
        "close": rows[0, 199]["close"] * 1.2,
        "market_cap": None,
        "volume": None,
    }
    rows[1, 199]["market_cap"] *= 1.5
    rows[2, 199]["volume"] *= 500
    scores_df = learning.market_anomaly_scores(
        spark, write_inputs(tmp_path, raw_prices=list(rows.values()))
    )
    flagged = {
        (row.asset_id, row.date): row.main_signal
        for row in scores_df.where("needs_review").collect()
    }
    assert flagged.pop(("a2", day(199))) in ("turnover", "volume_change")
    assert flagged == {
        ("a0", day(199)): "price_move",
        ("a1", day(199)): "supply_change",
    }
