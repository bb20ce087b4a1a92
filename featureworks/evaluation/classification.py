"""Classification metrics. Rows with a null label or prediction are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import all_present, column, share
from featureworks.sources.tables import create_local_dataframe

METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def _select_actual_and_predicted(
    df: DataFrame, label: str, prediction: str
) -> DataFrame:
    valid_df = df.filter(all_present(label, prediction))
    return valid_df.select(
        column(label).cast("int").alias("actual"),
        column(prediction).cast("int").alias("predicted"),
    )


def binary_confusion(df: DataFrame, *, label: str, prediction: str) -> DataFrame:
    """Return one row with ``tn``, ``fp``, ``fn``, ``tp``, ``accuracy`` and ``balanced_accuracy``.

    Balanced accuracy is averaged over the classes present in the labels.
    """
    counts_df = _select_actual_and_predicted(df, label, prediction).selectExpr(
        "count_if(actual <> 1 AND predicted <> 1) AS tn",
        "count_if(actual <> 1 AND predicted = 1) AS fp",
        "count_if(actual = 1 AND predicted <> 1) AS fn",
        "count_if(actual = 1 AND predicted = 1) AS tp",
    )
    recall = "try_divide(tp, tp + fn)"
    specificity = "try_divide(tn, tn + fp)"
    return counts_df.selectExpr(
        "*",
        "try_divide(tp + tn, tn + fp + fn + tp) AS accuracy",
        f"coalesce(({recall} + {specificity}) / 2, {recall}, {specificity}) AS balanced_accuracy",
    )


def confusion_matrix(
    df: DataFrame, classes: Sequence[int], *, label: str, prediction: str
) -> DataFrame:
    """Return one row per ``actual`` class, with a zero-filled ``predicted_<class>`` count column for each class."""
    counts_df = (
        _select_actual_and_predicted(df, label, prediction)
        .groupBy("actual")
        .pivot("predicted", list(classes))
        .count()
    )
    classes_df = create_local_dataframe(
        df.sparkSession, [(value,) for value in classes], "actual int"
    )
    count_cols = (
        F.zeroifnull(column(str(value))).alias(f"predicted_{value}")
        for value in classes
    )
    return classes_df.join(counts_df, "actual", "left").select("actual", *count_cols)


def classification_report(df: DataFrame, *, label: str, prediction: str) -> DataFrame:
    """Return precision, recall, F1 and ``support`` per class, plus macro and weighted averages and accuracy.

    Metrics with a zero denominator are reported as 0. Empty input produces an empty report.
    """
    counts_df = (
        _select_actual_and_predicted(df, label, prediction)
        .groupBy("actual", "predicted")
        .count()
    )
    class_counts_df = (
        counts_df.withColumn(
            "class", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy("class")
        .agg(
            F.expr("sum(if(actual = class, count, 0)) AS support"),
            F.expr("sum(if(predicted = class, count, 0)) AS predictions"),
            F.expr("sum(if(actual = predicted, count, 0)) AS correct"),
        )
    )
    class_metrics_df = class_counts_df.select(
        F.col("class").cast("string").alias("class_label"),
        share("correct", "predictions").alias("precision_score"),
        share("correct", "support").alias("recall_score"),
        F.expr("2 * correct / (predictions + support) AS f1_score"),
        "support",
        "correct",
    )

    def build_summary_expr(name: str, template: str) -> str:
        metrics_sql = ", ".join(
            f"{template.format(metric)} AS {metric}" for metric in METRIC_COLUMNS
        )
        return (
            f"struct('{name}' AS class_label, {metrics_sql}, sum(support) AS support)"
        )

    summary_exprs = (
        build_summary_expr("macro avg", "avg({})"),
        build_summary_expr("weighted avg", "sum({} * support) / sum(support)"),
        build_summary_expr("accuracy", "sum(correct) / sum(support)"),
    )
    summary_df = class_metrics_df.selectExpr(
        f"array({', '.join(summary_exprs)}) AS rows"
    ).selectExpr("inline(rows)")
    return class_metrics_df.drop("correct").unionByName(
        summary_df.filter("support > 0")
    )
