"""Ranking metrics with label 1 as the positive class. Rows with a missing label or score are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.columns import literal_array, quote, quote_all
from featureworks.operators.lookups import join_lookups
from featureworks.operators.ordering import SLICE_COLUMN, running_totals, slice_by_value
from featureworks.sources.scratch import materialize

COUNT_COLUMNS = ("positives", "negatives")


def _select_labelled_scores(
    scored: DataFrame, label: str, score: str, within: Sequence[str]
) -> DataFrame:
    exprs = f"int({quote(label)}) = 1 AS positive", f"double({quote(score)}) AS score"
    return scored.selectExpr(*quote_all(within), *exprs).dropna(
        subset=["positive", "score"]
    )


def _count_classes(df: DataFrame, *keys: str) -> DataFrame:
    count_exprs = F.expr("count_if(positive) AS positives"), F.expr(
        "count_if(NOT positive) AS negatives"
    )
    return df.groupBy(*quote_all(keys)).agg(*count_exprs)


def _cumulative_class_counts(
    scored: DataFrame, label: str, score: str, within: Sequence[str]
) -> DataFrame:
    """Class counts per distinct score, with their running totals from the highest score down."""
    sliced_df = slice_by_value(
        _select_labelled_scores(scored, label, score, within), "score"
    )
    return running_totals(
        _count_classes(sliced_df, *within, SLICE_COLUMN, "score"),
        "score",
        COUNT_COLUMNS,
        within,
        descending=True,
    )


def _summarise_curve(curve_df: DataFrame, within: Sequence[str]) -> DataFrame:
    negatives_below = "total_negatives - running_negatives + negatives / 2"
    precision = "running_positives / (running_positives + running_negatives)"
    return curve_df.groupBy(*quote_all(within)).agg(
        F.expr("zeroifnull(sum(positives + negatives)) AS row_count"),
        F.expr("zeroifnull(sum(positives)) AS positive_count"),
        F.expr(
            f"try_divide(sum(positives * ({negatives_below})), double(sum(positives)) * sum(negatives)) AS roc_auc"
        ),
        F.expr(
            f"try_divide(sum(positives * ({precision})), sum(positives)) AS average_precision"
        ),
    )


def threshold_curve(scored: DataFrame, *, label: str, score: str) -> DataFrame:
    """Return ``tp``, ``fp``, precision, recall and FPR, using each distinct score as an inclusive ``threshold``."""
    return _cumulative_class_counts(scored, label, score, ()).selectExpr(
        "score AS threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "tp / (tp + fp) AS precision_score",
        "try_divide(tp, total_positives) AS recall_score",
        "try_divide(fp, total_negatives) AS false_positive_rate",
    )


def ranking_quality(
    scored: DataFrame, *, label: str, score: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``positive_count`` and the exact ``roc_auc`` and ``average_precision`` per group.

    Ties get half credit in the AUC. Average precision is the mean precision at each positive row, not interpolated.
    """
    return _summarise_curve(
        _cumulative_class_counts(scored, label, score, within), within
    )


def approx_ranking_quality(
    scored: DataFrame,
    *,
    label: str,
    score: str,
    within: Sequence[str],
    steps: int = 256,
) -> DataFrame:
    """Approximate :func:`ranking_quality` in two scans that shuffle only quantile sketches and bin counts.

    Scores are binned at ``steps`` quantiles of each group's positive rows, and each cut point gets its own bin. A bin
    therefore contains either a single score or about 1 / ``steps`` of the positives, regardless of skew. The AUC error
    is below that fraction, and the average precision error is at most a small multiple of it. Cut points are kept in
    a DataFrame and joined by group, so the number of groups is not limited.
    """
    labelled_df = _select_labelled_scores(scored, label, score, within).withColumn(
        "_group", F.struct(*quote_all(within))
    )
    probabilities = literal_array([step / steps for step in range(steps + 1)], "double")
    quantiles = F.array_distinct(
        F.percentile_approx("score", probabilities, 10 * steps)
    ).alias("cuts")
    cuts_df = materialize(
        labelled_df.filter("positive").groupBy("_group").agg(quantiles)
    )
    joined_df = join_lookups(
        labelled_df, {"_group": cuts_df}, spread_by=["score"]
    ).withColumn("below", F.lit(0))
    for power in reversed(range((steps + 1).bit_length())):
        # One step of a binary search for the number of cut points below the score.
        probe = F.col("below") + 2**power
        is_below = F.get("cuts", probe - 1) < F.col("score")
        joined_df = joined_df.withColumn(
            "below", F.when(is_below, probe).otherwise(F.col("below"))
        )
    binned_df = joined_df.withColumn(
        SLICE_COLUMN, F.expr("2 * below + int(get(cuts, below) <=> score)")
    )
    bin_counts_df = _count_classes(binned_df, *within, SLICE_COLUMN)
    window = Window.partitionBy(*quote_all(within))
    running_cols = {
        f"running_{name}": F.sum(name).over(window.orderBy(F.desc(SLICE_COLUMN)))
        for name in COUNT_COLUMNS
    }
    total_cols = {f"total_{name}": F.sum(name).over(window) for name in COUNT_COLUMNS}
    return _summarise_curve(
        bin_counts_df.withColumns(running_cols | total_cols), within
    )
