"""Predict whether an observation will reach research grade from features known at upload.

The model is a logistic regression over hashed features. Feature hashing gives each observer and
taxon a weight without a vocabulary or a join. Regularization shrinks the weights of rare values
towards zero, so rare taxa fall back on the weights of their genus, family and order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    exp,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from fieldtally.functions.points import is_research
from fieldtally.models.regression import fit_logistic
from fieldtally.schemas import RANK_COLUMNS

# Colliding features share a weight, so allow a few buckets per observer and taxon.
NUM_HASH_BUCKETS = 2**17

# Prior variance of each weight on the log-odds scale; see `choose_variance`.
WEIGHT_VARIANCE = 0.1

# Stop when the relative loss improvement over recent iterations is below this. No iteration limit.
_TOLERANCE = 1e-6
_MANY_PHOTOS = 5


@dataclass(frozen=True)
class GradeModel:
    """Logistic regression model with one weight per hash bucket and an intercept."""

    weights: np.ndarray
    intercept: float

    def predict(self, observations: DataFrame) -> DataFrame:
        """Add the `probability` of research grade to each observation."""
        weights, intercept = self.weights, self.intercept

        @arrow_udf("double")
        def compute_log_odds(buckets: pa.Array) -> pa.Array:
            feature_weights = weights[buckets.flatten().to_numpy()]
            row_indices = buckets.value_parent_indices().to_numpy()
            return pa.array(
                intercept + np.bincount(row_indices, feature_weights, len(buckets))
            )

        probability = 1 / (
            1 + exp(-compute_log_odds(array(_hash_features(len(weights)))))
        )
        return observations.select(
            *observations.columns, probability.alias("probability")
        )


def with_grade_label(observations: DataFrame) -> DataFrame:
    """Filter to graded observations and add `label`: 1 for research grade, otherwise 0."""
    graded = observations.filter(col("quality_grade").isNotNull())
    return graded.withColumn("label", is_research(col("quality_grade")).cast("int"))


def fit(
    examples: DataFrame,
    slots: int = NUM_HASH_BUCKETS,
    variance: float = WEIGHT_VARIANCE,
) -> GradeModel:
    """Train on all labelled observations. Fit only an intercept if either class is missing."""
    [(count, positives)] = examples.agg(
        F.count("*"), count_if(col("label") == 1)
    ).collect()
    if positives in (0, count):
        return GradeModel(
            np.zeros(1), math.log((positives + 1) / (count - positives + 1))
        )
    hashed = examples.select("label", *_hash_features(slots))
    groups = list(map(list, _feature_groups()))
    return GradeModel(
        *fit_logistic(hashed, groups, slots, positives / count, variance, _TOLERANCE)
    )


def choose_variance(
    examples: DataFrame, candidates: Sequence[float], folds: int = 4
) -> float:
    """Return the variance with the lowest squared error on a 1/`folds` holdout set."""
    is_holdout = pmod(xxhash64("inat_obs_id"), lit(folds)) == 0

    def compute_holdout_error(variance: float) -> float:
        model = fit(examples.filter(~is_holdout), variance=variance)
        squared_error = (col("probability") - col("label")) ** 2
        return (
            model.predict(examples.filter(is_holdout))
            .agg(F.sum(squared_error))
            .first()[0]
            or 0.0
        )

    return min(candidates, key=compute_holdout_error)


def _hash_features(num_buckets: int) -> list[Column]:
    """Return a hash bucket index column for each feature."""
    return [
        pmod(F.hash(xxhash64(lit(name), value)), lit(num_buckets)).alias(name)
        for group in _feature_groups()
        for name, value in group.items()
    ]


def _feature_groups() -> list[dict[str, Column]]:
    """Return the observer, taxon and evidence features.

    Grades, votes and identifications are excluded because they are not known at upload.
    """
    taxon_features = {
        **{name: col(name) for name in ("taxon_id", "taxon_rank", *RANK_COLUMNS)},
        "species_or_finer": col("taxon_rank_level") <= 10,
        "identified": col("taxon_id").isNotNull(),
    }
    evidence_features = {
        "photos": when(col("photo_count") > _MANY_PHOTOS, _MANY_PHOTOS).otherwise(
            col("photo_count")
        ),
        "has_sound": col("sound_count") > 0,
        "has_media": greatest("photo_count", "sound_count") > 0,
        "captive": col("is_captive"),
        "located": col("latitude").isNotNull() & col("longitude").isNotNull(),
        "dated": col("observed_at").isNotNull() | col("observed_on").isNotNull(),
    }
    return [{"user_login": col("user_login")}, taxon_features, evidence_features]
