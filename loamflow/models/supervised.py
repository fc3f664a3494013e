"""Train, apply and evaluate supervised models on DataFrames with a ``split`` column."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.missing import null_double
from loamflow.functions.stats import root_mean_square
from loamflow.operators.reshape import unpivot_series
from loamflow.sources.folders import publishing, stage


def fit_and_predict(
    df: DataFrame,
    keep_cols: Sequence[str],
    features: Mapping[str, Column],
    target: Column,
    estimator: Predictor,
    model_path: str,
) -> DataFrame:
    """Fit on the ``train`` split, save the model, and return ``keep_cols`` with the saved model's ``estimate`` per row.

    Null features are filled with 0. If there are no training rows, no model is saved and the estimate is null.
    """
    feature_cols = [
        F.coalesce(expr.cast("double"), F.lit(0.0)).alias(f"x_{name}")
        for name, expr in features.items()
    ]
    examples = stage(
        df.select(*keep_cols, *feature_cols, target.cast("double").alias("target"))
    )
    train = examples.filter(F.col("split") == "train").drop(*keep_cols)
    if train.isEmpty():
        return examples.select(*keep_cols, null_double().alias("estimate"))
    assembler = VectorAssembler(
        inputCols=[f"x_{name}" for name in features], outputCol="features"
    )
    with publishing(df.sparkSession, model_path) as path:
        Pipeline(
            stages=[
                assembler,
                estimator.setLabelCol("target").setPredictionCol("estimate"),
            ]
        ).fit(train).save(path)
    return (
        PipelineModel.load(model_path)
        .transform(examples)
        .select(*keep_cols, "estimate")
    )


def evaluate_rmse(
    df: DataFrame, actual_col: str, predicted_col: str, baseline_col: str
) -> DataFrame:
    """Return a single row with the RMSE of the model and the baseline on the ``test`` split."""
    return df.filter((F.col("split") == "test") & F.col(baseline_col).isNotNull()).agg(
        F.count("*").alias("n_test"),
        root_mean_square(F.col(predicted_col) - F.col(actual_col)).alias("rmse"),
        root_mean_square(F.col(baseline_col) - F.col(actual_col)).alias(
            "baseline_rmse"
        ),
    )


def evaluate_auc(
    df: DataFrame, label_col: str, score_col: str, baseline_col: str
) -> DataFrame:
    """Return a single row with the ROC AUC of the model and the baseline on the ``test`` split.

    Scores in [0, 1] are rounded to six decimals, which bounds the size of the histogram being ranked.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("variable").orderBy("value"))
        - negatives / 2
    )
    histogram = (
        unpivot_series(
            df.filter(F.col("split") == "test"), [label_col], [score_col, baseline_col]
        )
        .groupBy("variable", F.round("value", 6).alias("value"))
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        .withColumn("wins", positives * negatives_below)
    )

    def total(value: Column, scorer: str) -> Column:
        return F.sum(F.when(F.col("variable") == scorer, value))

    def auc(scorer: str) -> Column:
        return F.try_divide(
            total(F.col("wins"), scorer),
            1.0 * total(positives, scorer) * total(negatives, scorer),
        )

    n_test = F.coalesce(total(positives + negatives, score_col), F.lit(0))
    return histogram.agg(
        n_test.alias("n_test"),
        auc(score_col).alias("auc"),
        auc(baseline_col).alias("baseline_auc"),
    )
