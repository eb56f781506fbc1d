"""Logistic regression shared by the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# L2 regularisation keeps the weights finite when a feature perfectly separates the classes.
_RIDGE_PENALTY = 0.01


def fit_and_score(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit on ``train_df`` and return ``scoring_df`` with ``score``, the predicted probability that ``label`` is true.

    ``features`` are SQL expressions valid on both DataFrames. If the training data does not contain both classes,
    every row gets the same score.
    """
    total, positives = train_df.selectExpr("count(*)", "count_if(label)").first()
    if positives in (0, total):
        return scoring_df.withColumn("score", F.lit((positives + 1) / (total + 2)))

    vector = array_to_vector(
        F.expr(f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)")
    ).alias("features")
    model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(
        train_df.select(vector, F.expr("double(label) AS label"))
    )
    # The last digits of the weights depend on row order, so round them to make the scores reproducible.
    terms = (
        f"{weight:.6f}D * ({feature})"
        for weight, feature in zip(model.coefficients, features)
    )
    return scoring_df.selectExpr(
        "*", f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)}))) AS score"
    )
