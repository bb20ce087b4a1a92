"""Card precision@k metrics for fraud scores, where investigators can review only k cards per day."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.evaluation.ranking import ranking_quality
from featureworks.functions.columns import all_present, column
from featureworks.functions.dates import date_of
from featureworks.operators.batches import sorted_groups
from featureworks.operators.ordering import top_k_per_group
from featureworks.operators.reshape import fill_missing_keys, unpivot_columns
from featureworks.session import run_concurrently
from featureworks.sources.scratch import materialize

CARDS_PER_DAY = 100


def card_scores(
    df: DataFrame, *, card: str, time: str, label: str, scores: Mapping[str, Column]
) -> DataFrame:
    """Unpivot scores into this module's input schema: ``scorer``, ``day``, ``card``, ``label`` and ``score``.

    Each transaction with a non-null card and time produces one row per non-null score.
    """
    wide_df = df.filter(all_present(card, time)).select(
        date_of(time).alias("day"),
        column(card).alias("card"),
        column(label).alias("label"),
        *(score.alias(name) for name, score in scores.items()),
    )
    long_df = unpivot_columns(
        wide_df, list(scores), "double", keep=["day", "card", "label"]
    )
    return long_df.withColumnsRenamed({"column_name": "scorer", "value": "score"})


def _aggregate_card_days(scores: DataFrame) -> DataFrame:
    return scores.groupBy("scorer", "day", "card").agg(
        F.max("score").alias("score"), F.max("label").alias("label")
    )


def _daily_top_k(daily_df: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        daily_df, ["scorer", "day"], [F.desc("score"), F.asc("card")], k, "rank"
    )


def top_cards(scores: DataFrame, k: int = CARDS_PER_DAY) -> DataFrame:
    """Return the top ``k`` cards per scorer and day, with their maximum score, maximum label and ``rank``.

    Ties are broken by ascending card id.
    """
    return _daily_top_k(_aggregate_card_days(scores), k)


def daily_card_precision(
    scores: DataFrame, k: int = CARDS_PER_DAY, *, remove_detected: bool = True
) -> DataFrame:
    """Compute card precision@k per scorer and day, excluding unlabelled rows.

    ``fraud_cards`` counts fraudulent cards not yet blocked, and ``detected_cards`` counts those in the top ``k``.
    ``card_precision`` is ``detected_cards / k``, and ``mean_card_precision`` is its mean over the scorer's days.
    Detected cards are treated as blocked and excluded from later days unless ``remove_detected`` is False.
    """
    daily_df = (
        _aggregate_card_days(scores.filter(all_present("label")))
        .withColumn("fraud", F.col("label") == 1)
        .drop("label")
    )
    if remove_detected:
        prior_days = (
            Window.partitionBy("scorer", "card")
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        daily_df = materialize(
            daily_df.withColumn(
                "removable", F.max("fraud").over(prior_days).eqNullSafe(True)
            )
        )
        joined_df = daily_df.join(
            materialize(_find_detection_days(daily_df, k)), ["scorer", "card"], "left"
        )
        is_active_fraud = "fraud AND day <= coalesce(detected_on, day)"
        is_detected = "day = detected_on"
    else:
        joined_df = daily_df.join(
            _daily_top_k(daily_df, k).drop("score", "fraud"),
            ["scorer", "day", "card"],
            "left",
        )
        is_active_fraud = "fraud"
        is_detected = "fraud AND rank IS NOT NULL"
    counts_df = joined_df.groupBy("scorer", "day").agg(
        F.expr(f"count_if({is_active_fraud}) AS fraud_cards"),
        F.expr(f"count_if({is_detected}) AS detected_cards"),
    )
    over_scorer = "OVER (PARTITION BY scorer)"
    return counts_df.selectExpr(
        "*",
        f"detected_cards / {k} AS card_precision",
        f"sum(detected_cards) {over_scorer} / ({k} * count(*) {over_scorer}) AS mean_card_precision",
    )


def _find_detection_days(daily_df: DataFrame, k: int) -> DataFrame:
    """Return the detection date of each detected card, per scorer.

    Each day depends on earlier detections, so days must be replayed in order, but only over a candidate set bounded
    by ``k`` and the number of days. A card with no prior fraud is never removed, so nothing ranked below the k-th such
    card can be reviewed. Neither can anything ranked below ``k * i`` on the i-th day. Remaining cards with no fraud
    to date are also pruned: they only occupy review slots, which the other cards' ranks already reflect.
    """
    kth_cards_df = _daily_top_k(daily_df.filter("NOT removable"), k).filter(
        F.col("rank") == k
    )
    cutoffs_df = kth_cards_df.selectExpr(
        "scorer", "day", "score AS floor_score", "card AS floor_card"
    )
    eligible_df = daily_df.join(
        materialize(cutoffs_df), ["scorer", "day"], "left"
    ).filter(
        "floor_score IS NULL OR score > floor_score OR (score = floor_score AND card <= floor_card)"
    )
    first_day, day_count = daily_df.agg(F.min("day"), F.count_distinct("day")).first()
    max_rank = k * (F.datediff("day", F.lit(first_day)) + 1)
    ranked_df = _daily_top_k(eligible_df, k * max(day_count, 1)).filter(
        F.col("rank") <= max_rank
    )
    candidates_df = ranked_df.filter("fraud OR removable").select(
        "scorer", "day", "card", "rank", "fraud"
    )
    sorted_df = candidates_df.repartition("scorer").sortWithinPartitions(
        "scorer", "day", "rank"
    )
    return sorted_df.mapInArrow(
        partial(_replay_detections, k), candidates_df.schema
    ).selectExpr("scorer", "card", "day AS detected_on")


def _replay_detections(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield new detections from sorted batches, keeping only blocked cards and one day's candidates in memory."""
    current_scorer = None
    for (scorer, _), candidates in sorted_groups(batches, key_count=2):
        cards = candidates["card"].combine_chunks()
        if scorer != current_scorer:
            current_scorer, blocked_cards = scorer, cards[:0]
        is_blocked = pc.is_in(cards, blocked_cards).to_numpy(zero_copy_only=False)
        is_detected = (
            ~is_blocked
            & candidates["fraud"].to_numpy()
            & (candidates["rank"].to_numpy() - np.cumsum(is_blocked) <= k)
        )
        blocked_cards = pa.concat_arrays([blocked_cards, cards.filter(is_detected)])
        yield from candidates.filter(is_detected).to_batches()


def performance_report(
    scores: DataFrame,
    scorers: Sequence[str],
    top_ks: Sequence[int] = (CARDS_PER_DAY,),
    decimals: int | None = 3,
) -> DataFrame:
    """Compute ``roc_auc``, ``average_precision`` and ``card_precision_at_<k>`` per scorer over the labelled rows.

    Metrics are rounded half-to-even to ``decimals`` places and are null when there is no data to compute them from.
    """

    def compute_ranking_metrics() -> DataFrame:
        metrics_df = ranking_quality(
            scores, label="label", score="score", within=["scorer"]
        )
        return metrics_df.select("scorer", "roc_auc", "average_precision")

    def compute_precision_at(k: int) -> DataFrame:
        mean_precision = F.max("mean_card_precision").alias(f"card_precision_at_{k}")
        return daily_card_precision(scores, k).groupBy("scorer").agg(mean_precision)

    report_df, *precision_dfs = run_concurrently(
        scores.sparkSession,
        [compute_ranking_metrics, *(partial(compute_precision_at, k) for k in top_ks)],
    )
    for precision_df in precision_dfs:
        report_df = report_df.join(precision_df, "scorer")
    if decimals is not None:
        report_df = report_df.withColumns(
            {name: F.bround(name, decimals) for name in report_df.columns[1:]}
        )
    return fill_missing_keys(report_df, "scorer", scorers)
