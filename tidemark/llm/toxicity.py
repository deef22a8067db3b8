"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Training uses a bounded sample of the labelled documents. It learns a lexicon of words and stems that occur almost
exclusively in toxic documents, which lets the model generalise beyond English. To avoid target leakage, training
features are computed out of fold, using a lexicon learned from the other folds. The last fold is held out from tree
training for calibration.

Scoring is a map-only stage over full texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm.arrays import to_list_array
from tidemark.llm.batches import map_chunks, temp_column_name, with_computed_columns
from tidemark.llm.bounds import sample_by_hash
from tidemark.llm.toxicity_features import (
    FEATURES,
    QUANTIZATION_LEVELS,
    distinct_terms,
    feature_matrix,
)
from tidemark.llm.words import word_array

THRESHOLD = 0.5
FOLDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. ``max_examples`` caps the labelled sample size and ``max_terms`` caps the lexicon size.

    A term enters the lexicon if it occurs in at least ``min_toxic`` toxic texts, counting near-duplicates once, and
    these make up at least ``min_precision`` of the texts that contain it.
    """

    max_examples: int = 20_000
    max_terms: int = 20_000
    min_toxic: int = 4
    min_precision: float = 0.9
    trees: int = 20
    depth: int = 3
    step_size: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Without examples of both classes, ``trees`` is None and every text scores ``base_rate``."""

    base_rate: float
    lexicon: tuple[str, ...] = ()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null labels and null ids are ignored, and conflicting labels resolve to toxic. Features use only the text.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    sampled_labels = F.broadcast(
        sample_by_hash(valid_labels, "doc_id", config.max_examples)
    )
    spark = docs.sparkSession
    with scratch.workspace(spark) as materialize:
        examples = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .select("text", "label", _minhash_key())
        )
        examples = materialize(
            examples.withColumn("fold", F.pmod("family", F.lit(FOLDS)).cast("int"))
        )
        base_rate = examples.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)
        *fold_lexicons, lexicon = _learn_lexicons(examples, config)
        # Sort for a reproducible fit. The limit enforces the cap even if many rows share an id.
        sorted_df = _build_out_of_fold_features(examples, fold_lexicons).orderBy(
            F.xxhash64("features", "label", "fold")
        )
        features_df = materialize(sorted_df.limit(config.max_examples))
        return ToxicityModel(base_rate, lexicon, *_fit_trees(features_df, config))


def _minhash_key() -> Column:
    """Return the MinHash of word trigrams. Near-duplicates usually share it, so they count once and share a fold."""

    def min_trigram_hash(words: Column) -> Column:
        trigram_hashes = F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )
        return F.coalesce(F.array_min(trigram_hashes), F.lit(0))

    return F.transform(F.array(word_array(F.col("text"))), min_trigram_hash)[0].alias(
        "family"
    )


def _learn_lexicons(
    examples: DataFrame, config: TrainingConfig
) -> list[tuple[str, ...]]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds."""

    def extract_terms(chunk: pa.RecordBatch):
        rows, terms = distinct_terms(chunk["text"])
        return terms, chunk["fold"].take(rows), chunk["family"].take(rows)

    def count_clean_terms(chunk: pa.RecordBatch):
        terms, folds, _ = extract_terms(chunk)
        grouped = pa.table({"term": terms, "fold": folds}).group_by(
            ["term", "fold"], use_threads=False
        )
        return [
            column.combine_chunks()
            for column in grouped.aggregate([([], "count_all")]).columns
        ]

    toxic_df = map_chunks(
        examples.filter("label = 1"),
        "text",
        "term string, fold int, family long",
        extract_terms,
    )
    toxic_df = toxic_df.groupBy("term", "fold").agg(
        F.count_distinct("family").alias("toxic")
    )
    clean_df = map_chunks(
        examples.filter("label = 0"),
        "text",
        "term string, fold int, clean long",
        count_clean_terms,
    )

    def qualifies_out_of_fold(fold: int) -> Column:
        n_toxic, n_clean = (
            F.sum((F.col("fold") != fold).cast("int") * F.col(name))
            for name in ("toxic", "clean")
        )
        return (n_toxic >= config.min_toxic) & (
            n_toxic >= config.min_precision * (n_toxic + n_clean)
        )

    counts = (
        toxic_df.unionByName(clean_df, allowMissingColumns=True)
        .fillna(0)
        .groupBy("term")
    )
    terms = counts.agg(
        F.array(*map(qualifies_out_of_fold, range(FOLDS + 1))).alias("learned"),
        F.sum("toxic").alias("toxic"),
    )
    rows = (
        terms.filter(F.array_contains("learned", True))
        .orderBy(F.desc("toxic"), "term")
        .take(config.max_terms)
    )
    return [
        tuple(row.term for row in rows if row.learned[fold])
        for fold in range(FOLDS + 1)
    ]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * len(FEATURES))


def _build_out_of_fold_features(
    examples: DataFrame, lexicons: list[tuple[str, ...]]
) -> DataFrame:
    def extract_features(chunk: pa.RecordBatch):
        matrix = np.zeros((len(chunk), len(FEATURES)))
        folds = chunk["fold"].to_numpy()
        for fold in np.unique(folds):
            matrix[folds == fold] = feature_matrix(
                chunk["text"].filter(folds == fold), lexicons[fold]
            )
        return _matrix_to_list_array(matrix), chunk["label"], folds

    return map_chunks(
        examples,
        "text",
        "features array<double>, label double, fold int",
        extract_features,
    )


def _fit_trees(
    features_df: DataFrame, config: TrainingConfig
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    """Fit the trees and calibrate on the holdout fold. If the training folds lack a class, use all rows for both."""
    features_df = features_df.withColumn("features", array_to_vector("features"))
    train_df = features_df.filter(F.col("fold") < FOLDS - 1)
    calibration_df = features_df.filter(F.col("fold") == FOLDS - 1)
    if train_df.select("label").distinct().count() < 2:
        train_df = calibration_df = features_df
    trees = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.step_size,
        maxBins=QUANTIZATION_LEVELS,
        seed=0,
    ).fit(train_df)
    trees.setRawPredictionCol("").setPredictionCol("")
    predictions = trees.transform(calibration_df).select(
        vector_to_array("probability")[1].alias("features"), "label"
    )
    # Anchor the curve at (0, 0) and (1, 1) so that scores outside a small fold's range are not clipped to its extremes.
    anchors = features_df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id)", "double(id)"
    )
    return trees, IsotonicRegression().fit(predictions.union(anchors))


def score(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add the calibrated toxicity probability as ``output_col``. Null text is scored as an empty string."""
    if model.trees is None:
        return docs.withColumn(output_col, F.lit(model.base_rate))
    lexicon, (features_col, raw_col, calibrated_col) = model.lexicon, (
        temp_column_name() for _ in range(3)
    )

    def extract_features(texts: pa.Array):
        return [_matrix_to_list_array(feature_matrix(texts, lexicon))]

    features_df = with_computed_columns(
        docs, "text", f"{features_col} array<double>", extract_features
    )
    trees = model.trees.copy().setFeaturesCol(features_col).setProbabilityCol(raw_col)
    scored = trees.transform(
        features_df.withColumn(features_col, array_to_vector(features_col))
    )
    calibration = (
        model.calibration.copy()
        .setFeaturesCol(raw_col)
        .setPredictionCol(calibrated_col)
    )
    scored = calibration.transform(
        scored.withColumn(raw_col, vector_to_array(raw_col)[1])
    )
    return scored.withColumn(output_col, F.col(calibrated_col)).drop(
        features_col, raw_col, calibrated_col
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged and including duplicates."""
    score_col = temp_column_name()
    return (
        score(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
