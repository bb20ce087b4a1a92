import random
from datetime import date, datetime, timedelta

import pytest

from featureworks.operators.behaviour import (
    calendar_spend,
    daily_labels,
    daily_panel,
    delayed_risk,
    trailing_spend,
    with_calendar_spend,
    with_delayed_risk,
    with_trailing_spend,
)
from featureworks.operators.skew import HotKeys, find_hot_keys
from featureworks.operators.temporal_split import SplitPeriods, temporal_split
from featureworks.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal

START = datetime(2020, 1, 1)


@pytest.fixture
def events(spark):
    """Return a factory that builds a DataFrame from (entity, hours since ``START``, amount or label) tuples."""

    def create_events(*rows):
        timestamped_rows = [
            (entity, START + timedelta(hours=hours), value)
            for entity, hours, value in rows
        ]
        return create_local_dataframe(
            spark, timestamped_rows, "entity string, time timestamp_ntz, value double"
        )

    return create_events


def test_calendar_window_covers_full_prior_days_and_day_to_date(events):
    df = events(
        ("a", 1, 10),
        ("a", 47, 20),
        ("a", 47, None),
        ("a", 47.5, 40),
        ("a", 48, 80),
        ("b", 47, 1),
    )
    spend_df = calendar_spend(df, "entity", "time", "value", windows=[1]).filter(
        "entity = 'a'"
    )
    features_df = spend_df.select(
        "earlier_count_1", "earlier_amount_1", "today_count", "today_amount"
    )
    assert_rows_equal(
        features_df,
        [(0, 0.0, 1, 10.0), (1, 10.0, 2, 20.0), (1, 10.0, 3, 60.0), (3, 60.0, 1, 80.0)],
    )


def test_trailing_window_excludes_lower_bound_without_precision_loss(events):
    df = events(("a", 5, 1e300), ("a", 5.5, 10), ("a", 29, 20), ("a", 29, None))
    latest_df = trailing_spend(df, "entity", "time", "value", windows=[1]).filter(
        "day(time) = 2"
    )
    assert_rows_equal(
        latest_df.select("trailing_count_1", "trailing_avg_1"), [(3, 10.0)]
    )


def test_delayed_risk_uses_labels_from_8_to_37_days_ago(events):
    history = [(str(age), -24 * age, 1) for age in (7, 8, 9, 37, 38)]
    labels_df = daily_labels(
        events(*history, *((entity, 0, None) for entity, _, _ in history)),
        "entity",
        "time",
        "value",
    )
    risk_df = (
        delayed_risk(labels_df, "entity")
        .filter("day = '2020-01-01'")
        .select("entity", "risk_1", "risk_7", "risk_30")
    )
    expected = {
        "7": (0, 0, 0),
        "8": (1, 1, 1),
        "9": (0, 1, 1),
        "37": (0, 0, 1),
        "38": (0, 0, 0),
    }
    assert_rows_equal(
        risk_df, [(entity, *map(float, risks)) for entity, risks in expected.items()]
    )


@pytest.mark.parametrize(
    "measure", [with_calendar_spend, with_trailing_spend, with_delayed_risk]
)
def test_hot_key_handling_does_not_change_features(events, measure):
    choice = random.Random(6).choice
    entities = ["a", "a", None, *"bcdefghijklmnop"]
    df = events(
        *(
            (choice(entities), 12 * choice(range(90)), choice([0, 1, None]))
            for _ in range(900)
        )
    )
    options = {"events": df} if measure is with_delayed_risk else {}
    (hot_keys,) = find_hot_keys(df, ["entity"])
    assert 0 < len(hot_keys.loads) < 10
    assert_rows_equal(
        *(
            measure(df, keys, "time", "value", **options)
            for keys in (hot_keys, HotKeys(["entity"], {}))
        )
    )


def test_panel_fills_leading_and_trailing_inactive_days(events):
    panel_df = daily_panel(
        events(("a", 0, 1), ("b", 30, 5), ("a", 50, 2)),
        "entity",
        "time",
        "value",
        windows=[1],
    )
    expected = [(1, 0, 0.0, None), (2, 1, 5.0, 0), (3, 0, 0.0, 1)]
    assert_rows_equal(
        panel_df.filter("entity = 'b'").selectExpr(
            "day(day)", "count", "amount", "prev_count_1"
        ),
        expected,
    )


def test_excludes_entity_from_test_set_once_fraud_label_is_known(events):
    fraud_hours = {
        "before": -1,
        "closing instant": 7 * 24,
        "day 8": 8 * 24,
        "day 12": 12 * 24,
        "day 13": 13 * 24,
    }
    fraud_events = [(entity, hours, 1) for entity, hours in fraud_hours.items()]
    legitimate_events = [
        (entity, 24 * day, 0) for entity in fraud_hours for day in (0, *range(13, 22))
    ]
    split_df = temporal_split(
        events(*fraud_events, *legitimate_events),
        "entity",
        "time",
        "value",
        SplitPeriods(date(2020, 1, 1)),
    )
    test_days_df = split_df.filter("split = 'test'").groupBy("entity").count()
    assert_rows_equal(
        test_days_df, [("before", 7), ("day 8", 2), ("day 12", 6), ("day 13", 7)]
    )
    assert split_df.filter("split = 'train'").count() == 6


def test_split_is_empty_without_training_rows(events):
    split_df = temporal_split(
        events(("a", 15 * 24, 0)),
        "entity",
        "time",
        "value",
        SplitPeriods(date(2020, 1, 1)),
    )
    assert split_df.isEmpty()
