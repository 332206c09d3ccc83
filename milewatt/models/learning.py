"""Shared model training utilities: the train/test split and fitting on pre-aggregated data.

Every model is linear in a few categorical features (``traits``) and bounded numeric features (``measures``). Training
rows with identical features are aggregated into one weighted row before fitting. This leaves the estimates unchanged,
and the table is scanned once for training regardless of the number of solver iterations.

Categorical values are feature-hashed into many more buckets than there are distinct values, so no vocabulary has to
be built or truncated.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    concat_ws,
    count,
    exp,
    get,
    lit,
    log,
    posexplode,
    when,
)

from milewatt.workspace import (
    literal_table,
    materialize,
    scratch_scope,
    repartition_if_needed,
)

logger = logging.getLogger(__name__)

TRAIN, TEST, MISSING = "train", "test", "missing"
TOLERANCE = 1e-4
GIVE_UP_AFTER = 1000

_SLOTS_PER_VALUE = 32
# Hash width bounds, in bits. If cardinality outgrows the maximum, collisions increase but no value is dropped.
_NARROWEST_HASH, _WIDEST_HASH = 13, 22


@dataclass(frozen=True)
class FeatureSpec:
    """Model features. Null is its own category in categorical ``traits``, and counts as 0 in numeric ``measures``."""

    traits: Mapping[str, Column]
    measures: Mapping[str, Column] = field(default_factory=dict)


def clip(number: Column, low: float, high: float) -> Column:
    """Clip ``number`` to [low, high] to limit the effect of outliers on predictions. Nulls are preserved."""
    return (
        when(number < low, low)
        .when(number > high, high)
        .otherwise(number.cast("double"))
    )


def _build_examples(
    rows: DataFrame, keep: Sequence[str], label: Column, features: FeatureSpec
) -> DataFrame:
    """Build examples, holding out whole households (IDs ending in '0') because a household's rows are correlated."""
    split = (
        when(label.isNull(), MISSING)
        .when(F.col("houseid").endswith("0"), TEST)
        .otherwise(TRAIN)
    )
    categorical_cols = [
        concat_ws("=", lit(name), col.cast("string"))
        for name, col in features.traits.items()
    ]
    numeric_cols = [
        coalesce(col, lit(0.0)).alias(name) for name, col in features.measures.items()
    ]
    return repartition_if_needed(rows).select(
        *keep,
        split.alias("split"),
        label.cast("double").alias("label"),
        array(*categorical_cols).alias("traits"),
        *numeric_cols,
    )


def _fit_and_score(
    examples: DataFrame,
    train_df: DataFrame,
    features: FeatureSpec,
    priors: Sequence[float],
    estimator: Estimator,
    penalty: float,
) -> DataFrame:
    """Fit on the pre-aggregated ``train_df`` and score all ``examples``. Log a warning if the fit does not converge.

    One low-weight pseudo-row per label in ``priors`` keeps the fit defined when a class or the training set is empty.
    The ridge ``penalty`` does not scale with the data, so it stabilizes small samples and barely affects large ones.
    """
    categorical_cols = {
        f"trait_{index}": get("traits", index) for index in range(len(features.traits))
    }
    pseudo_rows = [
        {"traits": ["prior"], "label": label, "weight": 0.01} for label in priors
    ]
    prior_df = literal_table(
        train_df.sparkSession,
        pseudo_rows,
        "traits array<string>, label double, weight double",
    )
    with scratch_scope(train_df.sparkSession):
        train_df = materialize(
            train_df.unionByName(prior_df, allowMissingColumns=True).fillna(0.0)
        )
        cardinality, total_weight = (
            train_df.select(posexplode("traits").alias("place", "trait"), "weight")
            .agg(
                approx_count_distinct("trait"),
                F.sum(when(F.col("place") == 0, F.col("weight"))),
            )
            .first()
        )
        num_features = 2 ** min(
            max((_SLOTS_PER_VALUE * cardinality).bit_length(), _NARROWEST_HASH),
            _WIDEST_HASH,
        )
        solver_params = {
            "weightCol": "weight",
            "standardization": False,
            "tol": TOLERANCE,
            "maxIter": GIVE_UP_AFTER,
        }
        hasher = FeatureHasher(
            inputCols=[*categorical_cols, *features.measures],
            outputCol="features",
            numFeatures=num_features,
        )
        stages = [
            hasher,
            estimator.setParams(regParam=penalty / total_weight, **solver_params),
        ]
        model = Pipeline(stages=stages).fit(train_df.withColumns(categorical_cols))
    iterations = model.stages[-1].summary.totalIterations
    if iterations < GIVE_UP_AFTER:
        logger.info("The fit converged after %d iterations", iterations)
    else:
        logger.warning("The fit had not converged after %d iterations", iterations)
    return model.transform(examples.withColumns(categorical_cols))


def predict_amount(
    rows: DataFrame,
    keep: Sequence[str],
    amount: Column,
    features: FeatureSpec,
    typical: float,
) -> DataFrame:
    """Fit a ridge regression on log(``amount``) and return the ``keep`` columns, ``split`` and ``predicted`` amount.

    ``amount`` is positive, or null where unknown. With no training data, the prediction defaults to ``typical``.
    """
    examples = _build_examples(rows, keep, log(amount), features)
    train_df = (
        examples.filter(F.col("split") == TRAIN)
        .groupBy("traits", *features.measures)
        .agg(avg("label").alias("label"), count("*").alias("weight"))
    )
    scored = _fit_and_score(
        examples,
        train_df,
        features,
        [math.log(typical)],
        LinearRegression(solver="l-bfgs"),
        0.1,
    )
    return scored.select(*keep, "split", exp("prediction").alias("predicted"))


def predict_class(
    rows: DataFrame,
    keep: Sequence[str],
    label: Column,
    num_classes: int,
    features: FeatureSpec,
    penalty: float,
) -> DataFrame:
    """Fit a logistic regression and return the ``keep`` columns, ``split`` and class probability array ``chances``.

    ``label`` is the zero-based class index, or null where the class is unknown.
    """
    examples = _build_examples(rows, keep, label, features)
    train_df = (
        examples.filter(F.col("split") == TRAIN)
        .groupBy("traits", *features.measures, "label")
        .agg(count("*").alias("weight"))
    )
    scored = _fit_and_score(
        examples, train_df, features, range(num_classes), LogisticRegression(), penalty
    )
    return scored.select(
        *keep, "split", vector_to_array("probability").alias("chances")
    )
