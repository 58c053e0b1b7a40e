"""Out-of-fold prediction: score each row with a model that was not trained on it."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import count

from pyspark.ml import Estimator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    isnotnull,
    lit,
    pmod,
    unwrap_udt,
    when,
    xxhash64,
    zip_with,
)

from fleetgauge.functions.numbers import clamp
from fleetgauge.plans.models.features import compute_z_scores
from fleetgauge.workspace import run_concurrently, materialize

NUM_FOLDS = 5
_UNLABELLED_FOLD = NUM_FOLDS


def cross_fit(
    df: DataFrame,
    key: str,
    label: Column,
    categories: Sequence[str],
    measures: Mapping[str, Column],
    estimator: Callable[[], Estimator],
    response: Callable[[Column], Column] = lambda linear_predictor: linear_predictor,
    num_features: int = 512,
) -> DataFrame:
    """Add an out-of-fold ``prediction``: ``response`` applied to the linear predictor. ``key`` must be unique.

    Labelled rows are split into folds by a hash of the key, and each fold is scored by a model trained on the
    other folds. Unlabelled rows are scored by a model trained on all folds. Predictions are clamped to the
    range of the training labels, and are null if no other row is labelled. The models are fitted concurrently
    and applied in a single pass. Features are hashed into ``num_features`` dimensions to bound the model size.
    """
    df = materialize(df)
    z_scores = compute_z_scores(df, measures)
    hasher = FeatureHasher(
        inputCols=[*categories, *z_scores],
        outputCol="features",
        numFeatures=num_features,
    )
    examples, fold_stats = _assign_folds(
        hasher.transform(df.withColumns({**z_scores, "label": label})), key
    )

    def fit_excluding_fold(held_out_fold: int) -> dict | None:
        train_stats = [stats for stats in fold_stats if stats.fold != held_out_fold]
        if not train_stats:
            return None
        fitted_model = estimator().fit(
            examples.filter(col("fold").isin([stats.fold for stats in train_stats]))
        )
        return {
            "weights": fitted_model.coefficients.toArray().tolist(),
            "intercept": fitted_model.intercept,
            "lowest": min(stats.lowest for stats in train_stats),
            "highest": max(stats.highest for stats in train_stats),
        }

    models = run_concurrently(
        df.sparkSession,
        *(partial(fit_excluding_fold, fold) for fold in range(_UNLABELLED_FOLD + 1))
    )
    models_schema = "array<struct<weights: array<double>, intercept: double, lowest: double, highest: double>>"
    model = from_json(lit(json.dumps(models)), models_schema)[col("fold")]

    sparse_vector = unwrap_udt("features")
    terms = zip_with(
        sparse_vector["indices"],
        sparse_vector["values"],
        lambda index, value: model["weights"][index] * value,
    )
    prediction = response(
        aggregate(terms, model["intercept"], lambda acc, term: acc + term)
    )
    return examples.select(
        *df.columns,
        clamp(prediction, model["lowest"], model["highest"]).alias("prediction")
    )


def _assign_folds(examples: DataFrame, key: str) -> tuple[DataFrame, list[Row]]:
    """Assign folds and collect their statistics, reseeding if there are multiple labelled rows but only one fold."""
    stats_aggs = (
        F.count("*").alias("size"),
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
    )
    for seed in count():
        fold = when(isnotnull("label"), pmod(xxhash64(lit(seed), key), lit(NUM_FOLDS)))
        with_folds = examples.withColumn("fold", fold.otherwise(_UNLABELLED_FOLD))
        fold_stats = (
            with_folds.filter(isnotnull("label"))
            .groupBy("fold")
            .agg(*stats_aggs)
            .collect()
        )
        if len(fold_stats) != 1 or fold_stats[0].size == 1:
            return with_folds, fold_stats
