"""Out-of-time train/test splits that mirror production: train on past data and evaluate on later data."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column, quote, quote_all
from featureworks.functions.dates import date_of, midnight
from featureworks.operators.behaviour import date_span


@dataclass(frozen=True)
class SplitPeriods:
    """A training period beginning at ``start``, followed by a label delay and then a test period."""

    start: date
    train_days: int = 7
    delay_days: int = 7
    test_days: int = 7

    @property
    def latest_date(self) -> date:
        """Upper bound on the dates in either set, even if the training data starts late in its period."""
        return self.start + timedelta(
            2 * self.train_days + self.delay_days + self.test_days
        )


def temporal_split(
    events_df: DataFrame,
    entity_col: str,
    time_col: str,
    label_col: str,
    periods: SplitPeriods,
) -> DataFrame:
    """Return the training and test events, identified by a ``split`` column.

    The training period includes its end timestamp. Test dates are relative to the first date with training rows.
    Known-positive entities no longer need detecting, so they are excluded from the test set: entirely if they were
    positive in training, and otherwise once the label delay has elapsed.
    """
    in_training = column(time_col).between(
        midnight(periods.start), midnight(periods.start + timedelta(periods.train_days))
    )
    train_df = events_df.filter(in_training).withColumn("split", F.lit("train"))
    first_train_date, _ = date_span(train_df, time_col)
    if first_train_date is None:
        return train_df

    test_start = first_train_date + timedelta(periods.train_days + periods.delay_days)
    test_end = test_start + timedelta(periods.test_days - 1)
    label_arrival_date = F.date_add(date_of(time_col), periods.delay_days + 1)
    known_positives_df = (
        events_df.filter(
            (column(label_col) == 1)
            & (in_training | label_arrival_date.between(test_start, test_end))
        )
        .groupBy(quote(entity_col))
        .agg(
            F.min(F.when(in_training, test_start).otherwise(label_arrival_date)).alias(
                "known_from"
            )
        )
        .select(
            quote(entity_col),
            F.explode(F.sequence("known_from", F.lit(test_end))).alias("_day"),
        )
    )
    candidates_df = events_df.withColumn("_day", date_of(time_col)).filter(
        F.col("_day").between(test_start, test_end)
    )
    test_df = candidates_df.filter(~in_training).join(
        known_positives_df, [entity_col, "_day"], "left_anti"
    )
    return train_df.unionByName(
        test_df.selectExpr(*quote_all(events_df.columns), "'test' AS split")
    )
