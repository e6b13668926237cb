"""Fit, save and apply the logistic regression model used for propensity and churn scores."""

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tierwise.sources.store import TableStore


def fit_classifier(
    examples: DataFrame, input_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a classifier for ``label_col`` (0 or 1) on numeric ``input_cols`` of roughly unit scale.

    With so few inputs, iteratively reweighted least squares converges in under ten passes, whereas
    a gradient method takes a hundred. Regularisation weakens as the training set grows.
    """
    # Low-weight synthetic rows keep the fit well defined if the log is too short for both classes.
    pseudo_examples = examples.sparkSession.range(4, numPartitions=1).select(
        *[(col("id") >= 2).cast("double").alias(name) for name in input_cols],
        col("id").isin(1, 3).cast("long").alias(label_col),
        lit(0.01).alias("weight"),
    )
    training = examples.select(
        *input_cols, label_col, lit(1.0).alias("weight")
    ).unionByName(pseudo_examples)
    estimator = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="inputs",
        labelCol=label_col,
        weightCol="weight",
        predictionCol="score",
        regParam=10 / max(examples.count(), 1),
        tol=1e-3,
    )
    assembler = VectorAssembler(inputCols=list(input_cols), outputCol="inputs")
    return Pipeline(stages=[assembler, estimator]).fit(training)


def save_model(store: TableStore, model: PipelineModel) -> None:
    """Save ``model`` to a new directory and commit it as the store's current model."""
    with store.commit() as commit:
        commit.marks["model"] = f"models/{uuid.uuid4().hex}"
        model.save(f"{store.root}/{commit.marks['model']}")


def load_model(store: TableStore) -> PipelineModel:
    """Load the store's current model."""
    return PipelineModel.load(f"{store.root}/{store.snapshot().marks['model']}")


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1."""
    return model.transform(df).drop("inputs")
