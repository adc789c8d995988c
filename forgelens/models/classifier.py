"""Learning a yes-or-no outcome from some rows, and judging it on the rows that were held out."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.models.results import ModelResult, log_and_build_result
from forgelens.store.scratch import save

SCORE_DECIMALS = 5

# Weights keep this many decimals, so that the order in which tasks finish cannot show in them.
_WEIGHT_DECIMALS = 4

_REGULARISATION = 0.001


def classify(
    examples: DataFrame, features: Sequence[str], label: str, score: str
) -> ModelResult:
    """Add ``score``, the probability of ``label`` by logistic regression on the features.

    Rows whose ``held_out`` is true take no part in learning, and give the ``held_out_auc``. If the
    other rows do not show both outcomes, every score is one half.
    """
    training = ~F.col("held_out")
    outcome = F.col(label)
    table = save(
        examples,
        training_positives=F.count_if(training & outcome),
        training_negatives=F.count_if(training & ~outcome),
        held_out_positives=F.count_if(~training & outcome),
        held_out_negatives=F.count_if(~training & ~outcome),
    )
    if table.metrics["training_positives"] and table.metrics["training_negatives"]:
        probability = _fit_score_expression(
            table.rows.filter(training), features, label
        )
    else:
        probability = F.lit(0.5)
    scored = table.rows.withColumn(score, probability).drop(*features)
    auc = area_under_roc(scored.filter("held_out"), label, score)
    return log_and_build_result(score, scored, {**table.metrics, "held_out_auc": auc})


def _fit_score_expression(
    training: DataFrame, features: Sequence[str], label: str
) -> Column:
    """The fitted model as a plain expression, so that scoring stays inside generated code."""
    vectors = training.select(
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARISATION).fit(vectors)
    fitted = [model.intercept, *model.coefficients.toArray()]
    intercept, *weights = np.round(fitted, _WEIGHT_DECIMALS).tolist()
    margin = sum(
        (F.col(name) * weight for name, weight in zip(features, weights)), intercept
    )
    return F.round(1 / (1 + F.exp(-margin)), SCORE_DECIMALS)


def area_under_roc(scored: DataFrame, label: str, score: str) -> float | None:
    """The chance that a positive row outscores a negative one; None unless there are both.

    Scores lie between 0 and 1 and are compared to ``SCORE_DECIMALS``, which bounds the window.
    """
    tallies = scored.groupBy(F.round(score, SCORE_DECIMALS).alias("level")).agg(
        F.count_if(F.col(label)).cast("double").alias("positives"),
        F.count_if(~F.col(label)).cast("double").alias("negatives"),
    )
    beaten = F.sum("negatives").over(Window.orderBy("level")) - F.col("negatives") / 2
    wins = tallies.withColumn("wins", F.col("positives") * beaten)
    return wins.agg(
        F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    ).first()[0]
