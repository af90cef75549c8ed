"""Logistic regression shared by the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's solvers require an iteration limit. Set it high so they stop on convergence tolerance.
MAX_ITERATIONS = 2**31 - 1


def fit_and_score(
    train_df: DataFrame,
    label_column: str,
    feature_columns: Sequence[str],
    scoring_df: DataFrame,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add its predicted ``score`` to ``scoring_df``.

    If the training data lacks either class, skip fitting and use the smoothed positive rate.
    """
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_column)
    ).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            "score", F.lit((positive_count + 1) / (row_count + 2))
        )

    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    label = F.col(label_column).cast("int").alias("label")
    assembled_df = assembler.transform(train_df).select("features", label)
    model = LogisticRegression(regParam=0.001, maxIter=MAX_ITERATIONS, tol=1e-4).fit(
        assembled_df
    )
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(feature_columns, model.coefficients)
    )
    return scoring_df.withColumn(
        "score", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )
