"""Compare classifiers on the same repeated train/validation splits."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.coding import predicted_label
from featureworks.functions.columns import column, quote, quote_all
from featureworks.functions.draws import split_label
from featureworks.models.counted_forest import counting_pays, forest_probabilities
from featureworks.models.knn import find_neighbours, majority_vote
from featureworks.models.logistic import fit_logistic
from featureworks.models.perceptron import best_epoch, fit_perceptron
from featureworks.models.svm import fit_kernel_svm
from featureworks.models.trees import (
    BOOSTING_SIZE,
    FOREST_SIZE,
    EnsembleSize,
    TreeModel,
    boosted_trees,
    probability_forest,
)
from featureworks.session import run_concurrently
from featureworks.sources.scratch import materialize
from featureworks.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class Holdout:
    """A train/validation split of a dataset with a 0/1 label.

    ``training`` holds the individual training rows. ``patterns`` has one row per distinct combination of features and
    label, with ``train_rows`` and ``validation_rows`` counts. Most models can be trained on these counts alone.
    """

    key: str
    features: Sequence[str]
    label: str
    training: DataFrame
    patterns: DataFrame


Classifier = Callable[[Holdout], DataFrame]


def _fit_predict_logistic(split: Holdout) -> DataFrame:
    model = fit_logistic(split.patterns, split.features, split.label, "train_rows")
    return split.patterns.withColumn("prediction", model.prediction())


def _fit_predict_perceptron(split: Holdout) -> DataFrame:
    margin = best_epoch(
        fit_perceptron(split.patterns, split.features, split.label, "train_rows")
    ).margin
    return split.patterns.withColumn("prediction", (margin.value() > 0).cast("int"))


def _fit_predict_svm(split: Holdout) -> DataFrame:
    model = fit_kernel_svm(split.patterns, split.features, split.label, "train_rows")
    return split.patterns.withColumn("prediction", (model.margin() > 0).cast("int"))


def _fit_predict_boosted_trees(size: EnsembleSize, split: Holdout) -> DataFrame:
    train_df = split.patterns.filter("train_rows > 0")
    model = TreeModel.fit(
        boosted_trees(*size),
        train_df,
        [split.key],
        split.features,
        split.label,
        "train_rows",
    )
    return model.score(split.patterns, "probability").withColumn(
        "prediction", predicted_label("probability")
    )


def _fit_predict_random_forest(size: EnsembleSize, split: Holdout) -> DataFrame:
    """Fit and apply a random forest, bootstrapping from pattern counts if duplicates are common, else from rows."""
    if counting_pays(
        *split.patterns.agg(F.zeroifnull(F.sum("train_rows")), F.count("*")).first()
    ):
        probabilities = forest_probabilities(
            split.patterns, split.key, split.features, split.label, "train_rows", size
        )
        scored_df = split.patterns.join(probabilities, split.key)
    else:
        model = TreeModel.fit(
            probability_forest(*size),
            split.training,
            [split.key],
            split.features,
            split.label,
        )
        scored_df = model.score(split.patterns, "probability")
    return scored_df.withColumn("prediction", predicted_label("probability"))


def _fit_predict_knn(split: Holdout) -> DataFrame:
    neighbours = find_neighbours(
        split.patterns, split.training, split.key, split.features, split.label
    )
    return split.patterns.join(majority_vote(neighbours, split.key), split.key)


def standard_classifiers(
    forest_size: EnsembleSize = FOREST_SIZE, boosting_size: EnsembleSize = BOOSTING_SIZE
) -> Mapping[str, Classifier]:
    """Return the six standard classifiers keyed by name, slowest first."""
    return {
        "boosted_trees": partial(_fit_predict_boosted_trees, boosting_size),
        "svm": _fit_predict_svm,
        "random_forest": partial(_fit_predict_random_forest, forest_size),
        "perceptron": _fit_predict_perceptron,
        "logistic": _fit_predict_logistic,
        "knn": _fit_predict_knn,
    }


CLASSIFIERS = standard_classifiers()


def compare_classifiers(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    *,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
    seeds: Sequence[int] = (1, 2, 3, 4, 5),
    validation_fraction: float = 0.2,
) -> DataFrame:
    """Return ``rows_used``, ``train_accuracy`` and ``validation_accuracy`` for each ``model``.

    Accuracies are averaged over one split per seed. Each classifier takes a :class:`Holdout` and returns its patterns
    with a ``prediction`` column. Models are fitted concurrently.
    """
    df = materialize(df.select(*quote_all([key, *features, label])))
    train_filters = [
        split_label([key], validation_fraction, seed) == "train" for seed in seeds
    ]
    patterns = materialize(
        df.groupBy(*quote_all([*features, label])).agg(
            F.min(quote(key)).alias(key),
            F.count("*").alias("_rows"),
            F.array(*map(F.count_if, train_filters)).alias("_train_rows"),
        )
    )

    def evaluate(name: str, split: int) -> tuple:
        counts = {
            "train_rows": F.col("_train_rows")[split],
            "validation_rows": F.expr(f"_rows - _train_rows[{split}]"),
        }
        holdout = Holdout(
            key,
            features,
            label,
            df.filter(train_filters[split]),
            patterns.withColumns(counts),
        )
        is_correct = (F.col("prediction") == column(label)).cast("int")
        accuracies = (
            F.try_divide(F.sum(is_correct * F.col(count_col)), F.sum(count_col))
            for count_col in counts
        )
        return (
            name,
            *classifiers[name](holdout).agg(F.sum("_rows"), *accuracies).first(),
        )

    spark = df.sparkSession
    metrics = run_concurrently(
        spark,
        (partial(evaluate, *args) for args in product(classifiers, range(len(seeds)))),
    )
    results = create_local_dataframe(
        spark, metrics, "model string, rows_used long, train double, validation double"
    )
    means = F.avg("train").alias("train_accuracy"), F.avg("validation").alias(
        "validation_accuracy"
    )
    return results.groupBy("model", "rows_used").agg(*means)
