import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from featureworks.evaluation.classification import (
    binary_confusion,
    classification_report,
)
from featureworks.evaluation.importance import permutation_importance
from featureworks.evaluation.investigations import (
    daily_card_precision,
    performance_report,
)
from featureworks.evaluation.ranking import approx_ranking_quality, ranking_quality
from featureworks.evaluation.regression import residual_distribution
from featureworks.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal

SCORES_SCHEMA = "scorer string, day date, card long, label int, score double"


def reference_daily_top_k(rows, k):
    """Yield (day, fraud card count, top-k detection count), excluding cards detected on earlier days."""
    blocked_cards = set()
    for day in sorted({row[1] for row in rows}):
        daily_rows = [
            (card, label, score)
            for _, tx_day, card, label, score in rows
            if tx_day == day and card not in blocked_cards
        ]
        ranked_cards = dict.fromkeys(
            card for card, _, _ in sorted(daily_rows, key=lambda row: (-row[2], row[0]))
        )
        fraud_cards = {card for card, label, _ in daily_rows if label == 1}
        detected_cards = fraud_cards.intersection(list(ranked_cards)[:k])
        blocked_cards |= detected_cards
        yield day, len(fraud_cards), len(detected_cards)


def test_precision_and_recall_are_not_swapped(spark):
    scored_df = create_local_dataframe(
        spark, [(1, 1), (1, 2), (1, 2), (1, 2), (3, None)], "actual int, guess int"
    )
    report_df = classification_report(
        scored_df, label="actual", prediction="guess"
    ).filter("class_label IN ('1', '2', '3')")
    assert_rows_equal(report_df, [("1", 1.0, 0.25, 0.4, 4), ("2", 0.0, 0.0, 0.0, 0)])


def test_balanced_accuracy_equals_recall_for_single_class(spark):
    scored_df = create_local_dataframe(
        spark, [(False, True), (False, False)], "actual boolean, guess boolean"
    )
    assert_rows_equal(
        binary_confusion(scored_df, label="actual", prediction="guess"),
        [(1, 1, 0, 0, 0.5, 0.5)],
    )


def test_ranking_metrics_handle_ties_constant_scores_and_single_class(spark):
    groups = {
        "tied": [(1, 3), (0, 2), (1, 2), (0, 1)],
        "constant": [(1, 5), (0, 5), (0, 5), (0, 5)],
        "no fraud": [(0, 1)],
        "all fraud": [(1, 1)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    scored_df = create_local_dataframe(spark, rows, "g string, y int, s int")
    metrics_df = ranking_quality(scored_df, label="y", score="s", within=["g"]).select(
        "g", "roc_auc", "average_precision"
    )
    expected = [
        ("tied", 7 / 8, 5 / 6),
        ("constant", 0.5, 0.25),
        ("no fraud", None, None),
        ("all fraud", None, 1.0),
    ]
    assert_rows_equal(metrics_df, expected)


@pytest.mark.parametrize(
    "score",
    [
        "exp(40 * (randn(1) + 2 * y))",
        "1e9 + (randn(1) + y) / 1e4",
        "if(rand(2) < 0.9, 0, randn(1) + 3 * y)",
        "-y",
    ],
)
def test_approx_ranking_metrics_are_within_tolerance_for_skewed_scores(spark, score):
    scored_df = (
        spark.range(200_000)
        .selectExpr("id % 2 AS g", "int(rand(0) < 0.03) AS y")
        .selectExpr("*", f"{score} AS s")
    )
    kwargs = {"label": "y", "score": "s", "within": ["g"]}
    results = (
        sorted(metric_fn(scored_df, **kwargs).collect())
        for metric_fn in (approx_ranking_quality, ranking_quality)
    )
    for estimate, exact in zip(*results, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate.roc_auc == pytest.approx(exact.roc_auc, abs=0.002)
        assert estimate.average_precision == pytest.approx(
            exact.average_precision, abs=0.01
        )


def test_approx_ranking_metrics_are_independent_of_group_count(spark):
    labelled_df = spark.range(30_000).selectExpr(
        "id", "nullif(id % 300, 0) AS g", "int(hash(id) > 0) AS y"
    )
    scored_df = labelled_df.selectExpr("g", "y", "hash(id, 1) + 9e8 * y AS s")
    kwargs = {"label": "y", "score": "s", "within": ["g"], "steps": 8}
    group_filter = "g IS NULL OR g = 1"
    subset_metrics_df = approx_ranking_quality(
        scored_df.filter(group_filter).coalesce(1), **kwargs
    )
    assert_rows_equal(
        approx_ranking_quality(scored_df.coalesce(1), **kwargs).filter(group_filter),
        subset_metrics_df,
    )
    assert subset_metrics_df.filter("roc_auc > 0.55").count() == 2


@pytest.mark.parametrize(
    ("fraud_rate", "day_count"), [(0.03, 25), (0.4, 25), (0.02, 3 * 365)]
)
def test_daily_card_precision_matches_reference(spark, fraud_rate, day_count):
    rng = random.Random(4)
    days = [date(2020, 1, 1) + timedelta(day) for day in range(day_count)]
    rows = [
        (
            "s",
            rng.choice(days),
            card,
            int(rng.random() < fraud_rate),
            card // 9 + rng.randrange(3),
        )
        for card in rng.choices(range(80), k=60 * day_count)
    ]
    precision_df = daily_card_precision(
        create_local_dataframe(spark, rows, SCORES_SCHEMA), k=4
    )
    assert_rows_equal(
        precision_df.select("day", "fraud_cards", "detected_cards"),
        reference_daily_top_k(rows, k=4),
    )


def test_report_has_one_column_per_top_k_and_rounds_half_to_even(spark):
    rows = [("s", date(2020, 1, 1), card, int(card == 0), -card) for card in range(3)]
    scores_df = create_local_dataframe(spark, rows, SCORES_SCHEMA)
    report_df = performance_report(scores_df, ["s", "absent"], top_ks=[1, 80])
    assert report_df.columns[-2:] == ["card_precision_at_1", "card_precision_at_80"]
    assert_rows_equal(
        report_df, [("s", 1.0, 1.0, 1.0, 0.012), ("absent", None, None, None, None)]
    )


def test_residual_density_integrates_to_one(spark):
    df = spark.range(5000).selectExpr("randn(1) AS actual")
    bins_df = residual_distribution(df, actual="actual", predicted=F.lit(0.0))
    area, count = bins_df.selectExpr(
        "sum(density * (bin_end - bin_start))", "sum(residual_count)"
    ).first()
    assert (area, count) == (pytest.approx(1, abs=0.005), 5000)


def test_permuting_only_used_feature_drops_accuracy_to_chance(spark):
    def predict(df):
        return df.withColumn("prediction", F.col("used").isNull())

    labelled_df = spark.range(10_000).selectExpr(
        "id", "id < 5000 AS label", "if(label, NULL, id) AS used", "id AS ignored"
    )
    result = permutation_importance(
        labelled_df, predict, keys=["id"], features=["ignored", "used"], label="label"
    )
    ignored, used = sorted(result.collect())
    assert tuple(ignored) == ("ignored", 1.0, 0.0, 0.0)
    assert (
        used.importance == pytest.approx(0.5, abs=0.01)
        and 0 < used.importance_stddev < 0.02
    )
