"""Model-agnostic permutation feature importance."""

from collections.abc import Callable, Sequence
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.columns import quote, quote_all
from featureworks.functions.draws import draw
from featureworks.session import repartition_by_keys
from featureworks.sources.scratch import materialize
from featureworks.sources.tables import create_local_dataframe

ROWS_PER_PERMUTATION_GROUP = 1000
IMPORTANCE_SCHEMA = "feature string, baseline_accuracy double, importance double, importance_stddev double"


def permutation_importance(
    df: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    *,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    repeats: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return the mean and standard deviation of the drop in accuracy when each ``feature`` is permuted.

    ``predict`` must add a ``prediction`` column and preserve the others. All features and repeats are scored in one
    job. Only rows changed by the permutation are rescored, so a feature the model ignores has exactly 0 importance.
    """
    is_correct = F.expr(f"int(int(prediction) <=> int({quote(label)}))")
    input_df = df.select(
        draw(keys, seed, "importance").alias("_row"), *quote_all([*features, label])
    )
    baseline_df = materialize(
        predict(input_df).select(
            *quote_all(input_df.columns), is_correct.alias("_was_correct")
        )
    )
    row_count, accuracy = baseline_df.agg(F.count("*"), F.avg("_was_correct")).first()
    if row_count == 0:
        return create_local_dataframe(
            df.sparkSession,
            [(name, None, None, None) for name in features],
            IMPORTANCE_SCHEMA,
        )

    permuted_df = _permute_each_feature(
        _with_permuted_features(baseline_df, features, row_count, repeats), features
    )
    deltas_df = (
        predict(permuted_df)
        .groupBy("_feature", "_repeat")
        .agg(F.sum(F.col("_was_correct") - is_correct))
    )

    accuracy_drops = [[0.0] * repeats for _ in features]
    for feature_index, repeat, added_errors in deltas_df.collect():
        accuracy_drops[feature_index][repeat] = added_errors / row_count
    result_rows = [
        (name, accuracy, fmean(drops), pstdev(drops))
        for name, drops in zip(features, accuracy_drops)
    ]
    return create_local_dataframe(df.sparkSession, result_rows, IMPORTANCE_SCHEMA)


def _with_permuted_features(
    df: DataFrame, features: Sequence[str], row_count: int, repeats: int
) -> DataFrame:
    """Replicate each row once per repeat and add another row's features as the ``_donor`` struct.

    Rows are hashed into small random buckets and their features are cyclically shifted within each bucket, so every
    row is a donor once per repeat. All rows are equally likely to be chosen, and no global sort or join is needed.
    """
    random_key = draw(["_row", "_repeat"], 0, "seat")
    repeated_df = df.withColumn(
        "_repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    )
    repeated_df = repeated_df.withColumn(
        "_ring",
        F.pmod(random_key, F.lit(max(1, row_count // ROWS_PER_PERMUTATION_GROUP))),
    )
    repeated_df = repartition_by_keys(repeated_df, "_repeat", "_ring")
    window = Window.partitionBy("_repeat", "_ring").orderBy(random_key)
    values = F.struct(*quote_all(features))
    return repeated_df.withColumn(
        "_donor", F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    )


def _permute_each_feature(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Emit one copy of each row per feature that differs from ``_donor``, substituting the donor's value.

    ``_feature`` holds the index of the substituted feature.
    """
    names = dict(enumerate(quote_all(features)))
    changed_indices_sql = ", ".join(
        f"if({name} <=> _donor.{name}, NULL, {index})" for index, name in names.items()
    )
    exploded_df = df.selectExpr(
        "*", f"explode(array({changed_indices_sql})) AS _feature"
    ).filter("_feature IS NOT NULL")
    permuted_exprs = (
        f"if(_feature = {index}, _donor.{name}, {name}) AS {name}"
        for index, name in names.items()
    )
    return exploded_df.selectExpr(
        f"* EXCEPT (_donor, {', '.join(names.values())})", *permuted_exprs
    )
