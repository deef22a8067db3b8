"""Market states learned from the data, as an alternative to fixed volatility thresholds.

All assets share one hidden Markov model. Each state emits daily log returns from a heavy-tailed Student t distribution,
and the day's sentiment selects the transition matrix. The model is fitted with Baum-Welch (Rabiner 1989): each
iteration is one Spark job whose tasks run the forward-backward algorithm on their assets, and only the summed
sufficient statistics are collected.

Returns are not clipped or filtered. Instead, the most volatile state has a rare jump component with a much larger
scale, which absorbs crashes and price errors so that they neither inflate its scale nor take up a separate state.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.functions.market import bucketize
from tidemark.operators import features
from tidemark.operators.frames import small_frame
from tidemark.operators.series import (
    chunk_by_length,
    collect_series,
    sequence_mask,
    pad_series,
    sum_over_tasks,
)
from tidemark.schemas import build_schema

log = logging.getLogger(__name__)

MOODS = ("FEAR", "NEUTRAL", "GREED", "UNKNOWN")
MOOD_BOUNDS = (45, 56)

LABELS_SCHEMA = build_schema(
    asset_id="string",
    date="date",
    state="int",
    state_probability="double",
    state_volatility="double",
    stay_probability="double",
)
PARAMETERS_SCHEMA = build_schema(
    mood="string",
    from_state="int",
    to_state="int",
    probability="double",
    mean_return="double",
    volatility="double",
)

_DEGREES_OF_FREEDOM = 5
_JUMP_SHARE, _JUMP_SCALE = 0.02, 2.0
_MIN_SCALE = 1e-4
_MAX_DAYS_PER_CHUNK = 250_000


@dataclass(frozen=True)
class StateModel:
    """HMM parameters, with states ordered by increasing volatility.

    ``switching[mood, i, j]`` is the transition probability from state i to state j.
    """

    start: np.ndarray
    switching: np.ndarray
    location: np.ndarray
    scale: np.ndarray
    converged: bool = False

    @classmethod
    def initial(cls, states: int) -> StateModel:
        transitions = np.tile(0.96 * np.eye(states) + 0.04 / states, (len(MOODS), 1, 1))
        return cls(
            np.full(states, 1 / states),
            transitions,
            np.zeros(states),
            np.geomspace(0.008, 0.08, states),
        )

    @property
    def volatility(self) -> np.ndarray:
        return self.scale * math.sqrt(_DEGREES_OF_FREEDOM / (_DEGREES_OF_FREEDOM - 2))

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the transition probabilities as a DataFrame, with each target state's mean return and volatility."""
        rows = [
            (
                MOODS[mood],
                from_state,
                to_state,
                probability,
                self.location[to_state],
                self.volatility[to_state],
            )
            for (mood, from_state, to_state), probability in np.ndenumerate(
                self.switching
            )
        ]
        return small_frame(spark, rows, PARAMETERS_SCHEMA)


def build_observations(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Collect each asset's log returns and sentiment buckets into arrays, materialised for reuse across iterations."""
    mood = F.coalesce(
        bucketize(F.col("fear_greed"), MOOD_BOUNDS, range(len(MOODS) - 1)),
        F.lit(len(MOODS) - 1),
    )
    observations = features.with_sentiment(
        features.with_returns(prices), sentiment
    ).withColumns(
        {"mood": mood, "log_return": F.log("close") - F.log("previous_close")}
    )
    return scratch.materialize(collect_series(observations, ["log_return", "mood"]))


def fit_states(
    series: DataFrame, states: int = 4, max_passes: int = 25, tolerance: float = 1e-3
) -> StateModel:
    """Run Baum-Welch until the log likelihood per return improves by less than ``tolerance``.

    If the fit has not converged after ``max_passes``, log a warning and return the model with ``converged=False``.
    """
    model = StateModel.initial(states)
    log_likelihood = -math.inf
    for iteration in range(max_passes):
        totals = sum_over_tasks(
            series.select("log_return", "mood"), partial(_e_step, model)
        )
        if totals is None or totals[1] == 0:
            return model
        model = _m_step(model, totals[2:])
        prev_log_likelihood = log_likelihood
        log_likelihood = totals[0] / totals[1]
        log.info(
            "pass %d: log likelihood %.4f per return", iteration + 1, log_likelihood
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            return replace(model, converged=True)
    log.warning("the hidden states did not converge in %d passes", max_passes)
    return model


def label_states(series: DataFrame, model: StateModel) -> DataFrame:
    """Label each asset-day with its most probable state and that state's self-transition probability.

    State probabilities are conditioned on the asset's full history.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for assets in chunk_by_length(batches, "mood", _MAX_DAYS_PER_CHUNK):
            posterior = _ForwardBackward(model, assets).belief.transpose(1, 0, 2)[
                sequence_mask(assets["mood"])
            ]
            state = posterior.argmax(1).astype(np.int32)
            mood = assets["mood"].flatten().to_numpy()
            keys = [
                assets["asset_id"].take(pc.list_parent_indices(assets["date"])),
                assets["date"].flatten(),
            ]
            values = [
                state,
                posterior.max(1).clip(max=1),
                model.volatility[state],
                model.switching[mood, state, state],
            ]
            yield pa.record_batch(keys + values, names=LABELS_SCHEMA.names)

    return series.mapInArrow(label_batches, LABELS_SCHEMA)


def _student_t_terms(
    deviation: np.ndarray, scale: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Student t tail term, ``1 + z**2 / dof``, and the unnormalised density of a deviation."""
    tail_term = 1 + (deviation / scale) ** 2 / _DEGREES_OF_FREEDOM
    return tail_term, tail_term ** (-(_DEGREES_OF_FREEDOM + 1) / 2) / scale


class _ForwardBackward:
    """Scaled forward-backward algorithm, vectorised across assets. Arrays are indexed by step, asset and state.

    Steps with a missing return, including the padding of shorter series, have the same likelihood in every state.
    """

    def __init__(self, model: StateModel, assets: pa.RecordBatch) -> None:
        self.returns = pad_series(assets["log_return"], np.nan).T.copy()
        self.moods = pad_series(assets["mood"], 0).T.copy()
        self.observed = ~np.isnan(self.returns)
        self.tail, density = _student_t_terms(
            self.returns[..., None] - model.location, model.scale
        )
        jump_density = np.zeros_like(density)
        jump_density[..., -1] = (
            _JUMP_SHARE * _student_t_terms(self.returns, _JUMP_SCALE)[1]
        )
        density[..., -1] *= 1 - _JUMP_SHARE
        self.ordinary = density / (density + jump_density)
        density = np.where(self.observed[..., None], density + jump_density, 1.0)

        self.forward, self.evidence = np.empty_like(density), np.empty_like(
            self.returns
        )
        for step, moods in enumerate(self.moods):
            prior = (
                np.einsum("ai,aij->aj", self.forward[step - 1], model.switching[moods])
                if step
                else model.start
            )
            joint = prior * density[step]
            self.evidence[step] = joint.sum(1)
            self.forward[step] = joint / self.evidence[step, :, None]

        backward = np.ones_like(density)
        self.onward = density / self.evidence[..., None]
        for step in range(len(density) - 1, 0, -1):
            self.onward[step] *= backward[step]
            backward[step - 1] = np.einsum(
                "aij,aj->ai", model.switching[self.moods[step]], self.onward[step]
            )
        self.belief = self.forward * backward


def _e_step(
    model: StateModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield each chunk's log likelihood (up to a constant), return count and sufficient statistics for ``_m_step``."""
    for assets in chunk_by_length(batches, "mood", _MAX_DAYS_PER_CHUNK):
        result = _ForwardBackward(model, assets)
        mask = sequence_mask(assets["mood"]).T
        returns = result.returns[result.observed]
        posterior = (result.belief * result.ordinary)[result.observed]
        weight = (
            posterior * (1 + 1 / _DEGREES_OF_FREEDOM) / result.tail[result.observed]
        )
        stats = [
            result.belief[0].sum(0),
            posterior.sum(0),
            weight.sum(0),
            returns @ weight,
            returns**2 @ weight,
        ]
        for mood, transitions in enumerate(model.switching):
            mood_mask = mask[1:] & (result.moods[1:] == mood)
            stats.extend(
                transitions
                * (result.forward[:-1][mood_mask].T @ result.onward[1:][mood_mask])
            )
        yield np.concatenate(
            [[np.log(result.evidence[result.observed]).sum(), len(returns)], *stats]
        )


def _m_step(model: StateModel, stats: np.ndarray) -> StateModel:
    """Re-estimate the parameters from the sufficient statistics.

    The previous parameters count as one pseudo-observation, so no state can collapse.
    """
    num_states = len(model.scale)
    (
        start_counts,
        state_counts,
        weight,
        first_moment,
        second_moment,
        *transition_counts,
    ) = stats.reshape(-1, num_states)
    location = (first_moment + model.location) / (weight + 1)
    sum_of_squares = second_moment - 2 * location * first_moment + location**2 * weight
    scale = np.sqrt((sum_of_squares + model.scale**2) / (state_counts + 1)).clip(
        _MIN_SCALE
    )
    start = start_counts + model.start
    transitions = np.reshape(transition_counts, model.switching.shape) + model.switching
    start = start / start.sum()
    transitions = transitions / transitions.sum(2, keepdims=True)
    order = scale.argsort()
    return StateModel(
        start[order], transitions[:, order][:, :, order], location[order], scale[order]
    )
