"""Rolling behavioural features per entity, such as a card or a terminal.

Events are partitioned by entity, so window functions compute each event's features after a single shuffle. Events with
hot keys are instead pre-aggregated by day and timestamp and joined back, which gives the same results. Range frames
over dates handle inactive days, so no dense entity-by-day grid is needed.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.columns import all_present, column, quote, quote_all
from featureworks.functions.dates import date_of
from featureworks.operators.lookups import join_lookups
from featureworks.operators.skew import HotKeys
from featureworks.session import repartition_by_keys
from featureworks.sources.scratch import materialize

WINDOWS = (1, 7, 30)
LABEL_DELAY = 7
DAY_COLUMN = "day"
SPEND_MEASURES = ("count", "amount")


def date_span(events: DataFrame, time: str) -> tuple[date, date] | tuple[None, None]:
    """Return the earliest and latest event dates."""
    return tuple(events.agg(F.min(date_of(time)), F.max(date_of(time))).first())


def _group_by_day(events: DataFrame, entity: str, time: str):
    return events.filter(all_present(entity, time)).groupBy(
        quote(entity), date_of(time).alias(DAY_COLUMN)
    )


def _aggregate_by_timestamp(
    events: DataFrame, entity: str, time: str, amount: str
) -> DataFrame:
    grouped = events.filter(all_present(entity, time)).groupBy(
        quote(entity), quote(time)
    )
    return grouped.agg(
        F.count("*").alias("count"), F.sum(quote(amount)).alias("amount")
    )


def _sum_over_days(measure: str, entity: str, max_lag: int, min_lag: int) -> str:
    """Build SQL that sums a daily measure from ``max_lag`` to ``min_lag`` days ago, defaulting to 0."""
    if max_lag < min_lag:
        return "0L"
    window_spec = f"PARTITION BY {quote(entity)} ORDER BY {DAY_COLUMN} RANGE BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING"
    return f"coalesce(sum({measure}) OVER ({window_spec}), 0)"


def _measures(windows: Sequence[int]) -> Iterator[tuple[str, int]]:
    return ((measure, days) for days in windows for measure in SPEND_MEASURES)


def with_calendar_spend(
    events: DataFrame,
    hot: HotKeys,
    time: str,
    amount: str,
    windows: Sequence[int] = WINDOWS,
    counted_earlier: Column | None = None,
) -> DataFrame:
    """Add the :func:`calendar_spend` features to each event, using the key column of ``hot`` as the entity.

    Events with a null entity get null features. Events with a null timestamp are dropped.
    """
    (entity,) = hot.names

    def add_window_features(rows: DataFrame) -> DataFrame:
        count = F.lit(1) if counted_earlier is None else counted_earlier.cast("int")
        temp_columns = {
            DAY_COLUMN: date_of(time),
            "_count": count,
            "_amount": column(amount),
        }
        day_window = (
            f"OVER (PARTITION BY {quote(entity)}, {DAY_COLUMN} ORDER BY {quote(time)})"
        )
        lookback_exprs = (
            f"{_sum_over_days(f'_{name}', entity, days, 1)} AS earlier_{name}_{days}"
            for name, days in _measures(windows)
        )
        running_exprs = (
            f"count(*) {day_window} AS today_count",
            f"sum(_amount) {day_window} AS today_amount",
        )
        return rows.withColumns(temp_columns).selectExpr(
            *quote_all(rows.columns), *lookback_exprs, *running_exprs
        )

    aggregate_features = partial(
        calendar_spend, amount=amount, windows=windows, counted_earlier=counted_earlier
    )
    return _compute_event_features(
        events, hot, time, add_window_features, aggregate_features
    )


def with_trailing_spend(
    events: DataFrame,
    hot: HotKeys,
    time: str,
    amount: str,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Like :func:`with_calendar_spend`, but add the :func:`trailing_spend` features.

    Spark recomputes a sliding frame's sum for every row. The frames used here either only expand or slide once a day,
    which keeps the cost linear: the oldest event in a window provides the sum from itself to the end of its day.
    """
    (entity,) = hot.names
    order_desc = f"ORDER BY {quote(time)} DESC"

    def build_oldest_value_sql(expr: str, days: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{days - 1} 23:59:59.999999' DAY TO SECOND FOLLOWING"
        return f"last({expr}) OVER (PARTITION BY {quote(entity)} {order_desc} {frame})"

    def build_total_sql(name: str, days: int) -> str:
        first_day_sum = f"if({build_oldest_value_sql(DAY_COLUMN, days)} = date_sub({DAY_COLUMN}, {days}), {build_oldest_value_sql(f'_after_{name}', days)}, 0)"
        return f"({first_day_sum} + {_sum_over_days(f'_{name}', entity, days - 1, 1)} + _through_{name})"

    def add_window_features(rows: DataFrame) -> DataFrame:
        temp_columns = {
            DAY_COLUMN: date_of(time),
            "_count": F.lit(1),
            "_amount": F.zeroifnull(column(amount)),
        }
        intraday_exprs = (
            f"sum(_{name}) OVER (PARTITION BY {quote(entity)}, {DAY_COLUMN} {order}) AS _{prefix}_{name}"
            for prefix, order in (
                ("through", f"ORDER BY {quote(time)}"),
                ("after", order_desc),
            )
            for name in SPEND_MEASURES
        )
        feature_exprs = []
        for days in windows:
            feature_exprs.append(
                f"{build_total_sql('count', days)} AS trailing_count_{days}"
            )
            feature_exprs.append(
                f"{build_total_sql('amount', days)} / {build_total_sql('count', days)} AS trailing_avg_{days}"
            )
        return (
            rows.withColumns(temp_columns)
            .selectExpr("*", *intraday_exprs)
            .selectExpr(*quote_all(rows.columns), *feature_exprs)
        )

    return _compute_event_features(
        events,
        hot,
        time,
        add_window_features,
        partial(trailing_spend, amount=amount, windows=windows),
    )


def _compute_event_features(
    events: DataFrame,
    hot: HotKeys,
    time: str,
    add_window_features: Callable[[DataFrame], DataFrame],
    aggregate_features: Callable[[DataFrame, str, str], DataFrame],
) -> DataFrame:
    """Compute features with window functions for regular keys, and by joining per-timestamp aggregates for hot keys."""
    (entity,) = hot.names
    valid_df = events.filter(all_present(entity, time))
    features_df = add_window_features(
        repartition_by_keys(valid_df.filter(~hot.holds()), entity)
    )
    if hot:
        hot_df = valid_df.filter(hot.holds())
        lookups = {(entity, time): aggregate_features(hot_df, entity, time)}
        features_df = features_df.unionByName(
            join_lookups(hot_df, lookups, spread_by=events.columns, how="inner")
        )
    null_entity_df = events.filter(column(entity).isNull() & all_present(time))
    return features_df.unionByName(null_entity_df, allowMissingColumns=True)


def calendar_spend(
    events: DataFrame,
    entity: str,
    time: str,
    amount: str,
    windows: Sequence[int] = WINDOWS,
    counted_earlier: Column | None = None,
) -> DataFrame:
    """Return one row per entity and timestamp with same-day running spend and totals for the preceding days.

    ``today_count`` and ``today_amount`` include the current timestamp and ties; the amount is null until the first
    non-null value. ``earlier_count_<w>`` and ``earlier_amount_<w>`` cover the previous ``w`` calendar days. If the
    ``counted_earlier`` predicate is given, only matching events contribute to the earlier counts.
    """
    count = F.count("*") if counted_earlier is None else F.count_if(counted_earlier)
    daily_df = _group_by_day(events, entity, time).agg(
        count.alias("count"), F.sum(quote(amount)).alias("amount")
    )
    lookback_df = repartition_by_keys(daily_df, entity).selectExpr(
        quote(entity),
        DAY_COLUMN,
        *(
            f"{_sum_over_days(name, entity, days, 1)} AS earlier_{name}_{days}"
            for name, days in _measures(windows)
        ),
    )
    timestamp_totals_df = repartition_by_keys(
        _aggregate_by_timestamp(events, entity, time, amount).withColumn(
            DAY_COLUMN, date_of(time)
        ),
        entity,
        DAY_COLUMN,
    )
    day_window = Window.partitionBy(quote(entity), DAY_COLUMN).orderBy(quote(time))
    running_totals = {
        f"today_{name}": F.sum(name).over(day_window) for name in SPEND_MEASURES
    }
    return (
        timestamp_totals_df.join(lookback_df, [entity, DAY_COLUMN])
        .withColumns(running_totals)
        .drop(DAY_COLUMN, "count", "amount")
    )


def trailing_spend(
    events: DataFrame,
    entity: str,
    time: str,
    amount: str,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Compute ``trailing_count_<w>`` and ``trailing_avg_<w>`` over the last ``w * 24`` hours per entity and timestamp.

    Each window has three parts: the rest of the day ``w`` days ago, the full days since, and the current day so far.
    To compute the first part, each timestamp emits a zero-valued marker row at the window start. No sums are
    subtracted, so a very large amount does not cause precision loss in later windows. Null amounts are treated as 0.
    """
    timestamp_totals_df = _aggregate_by_timestamp(events, entity, time, amount)
    markers_df = timestamp_totals_df.withColumn(
        "back", F.explode(F.lit([0, *windows]))
    ).selectExpr(
        quote(entity),
        quote(time),
        "back",
        f"{quote(time)} - make_dt_interval(back) AS mark",
        f"date(mark) AS {DAY_COLUMN}",
        *(f"if(back = 0, coalesce({name}, 0), 0) AS {name}" for name in SPEND_MEASURES),
    )
    daily_df = _group_by_day(events, entity, time).agg(
        F.count("*").alias("count"), F.sum(quote(amount)).alias("amount")
    )
    full_days_df = repartition_by_keys(daily_df, entity).selectExpr(
        quote(entity),
        DAY_COLUMN,
        *(
            f"{_sum_over_days(name, entity, days - 1, 1)} AS whole_{name}_{days}"
            for name, days in _measures(windows)
        ),
    )

    day_window = Window.partitionBy(quote(entity), DAY_COLUMN).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = day_window.orderBy("mark")
    desc_window = day_window.orderBy(F.desc("mark"), F.desc("back"))
    # The inner join also drops marker rows on days when the entity has no events.
    markers_df = repartition_by_keys(markers_df, entity, DAY_COLUMN).join(
        full_days_df, [entity, DAY_COLUMN]
    )
    partial_sums_df = markers_df.withColumns(
        {
            f"part_{name}": F.when(
                F.col("back") == 0, F.sum(name).over(asc_window)
            ).otherwise(F.sum(name).over(desc_window))
            for name in SPEND_MEASURES
        }
    )

    def build_total_sql(name: str, days: int) -> str:
        return f"sum(CASE back WHEN 0 THEN part_{name} + whole_{name}_{days} WHEN {days} THEN part_{name} END)"

    feature_exprs = []
    for days in windows:
        feature_exprs.append(
            F.expr(f"{build_total_sql('count', days)} AS trailing_count_{days}")
        )
        feature_exprs.append(
            F.expr(
                f"{build_total_sql('amount', days)} / {build_total_sql('count', days)} AS trailing_avg_{days}"
            )
        )
    return partial_sums_df.groupBy(quote(entity), quote(time)).agg(*feature_exprs)


def daily_labels(events: DataFrame, entity: str, time: str, label: str) -> DataFrame:
    """Count ``labelled`` and ``positive`` events per entity and active day. Supports streaming DataFrames."""
    counts = F.count(quote(label)).alias("labelled"), F.count_if(
        column(label) == 1
    ).alias("positive")
    return _group_by_day(events, entity, time).agg(*counts)


def delayed_risk(
    daily_df: DataFrame,
    entity: str,
    windows: Sequence[int] = WINDOWS,
    delay: int = LABEL_DELAY,
) -> DataFrame:
    """Add the label count ``labelled_<w>`` and positive rate ``risk_<w>`` to the output of :func:`daily_labels`.

    Labels arrive ``delay`` days late, so each window covers the ``w`` days ending ``delay + 1`` days ago.
    """
    return repartition_by_keys(daily_df, entity).withColumns(
        _risk_columns(entity, windows, delay)
    )


def with_delayed_risk(
    rows: DataFrame,
    hot: HotKeys,
    time: str,
    label: str,
    *,
    events: DataFrame,
    windows: Sequence[int] = WINDOWS,
    delay: int = LABEL_DELAY,
) -> DataFrame:
    """Add the :func:`delayed_risk` features to each row, using the key column of ``hot`` as the entity.

    ``rows`` is evaluated and shuffled once. Hot keys are salted in that shuffle and get their features from daily
    aggregates of ``events``, which contains the same events and is cheaper to read. Rows with a null entity or
    timestamp are dropped.
    """
    (entity,) = hot.names
    temp_columns = {
        DAY_COLUMN: date_of(time),
        "labelled": all_present(label).cast("int"),
        "positive": (column(label) == 1).cast("int"),
    }
    partition_key = (
        F.struct(column(entity), hot.salt(events.columns)) if hot else column(entity)
    )
    risk_columns = _risk_columns("_group", windows, delay)
    partitioned_df = repartition_by_keys(
        rows.filter(all_present(entity, time)).withColumn("_group", partition_key),
        "_group",
    )
    features_df = partitioned_df.withColumns(temp_columns).withColumns(risk_columns)
    if hot:
        hot_risk_df = delayed_risk(
            daily_labels(events.filter(hot.holds()), entity, time, label),
            entity,
            windows,
            delay,
        )
        hot_risk_df = materialize(
            hot_risk_df.select(
                quote(entity), DAY_COLUMN, F.struct(*risk_columns).alias("_busy")
            )
        )
        hot_overrides = {
            name: F.coalesce(F.col("_busy")[name], name) for name in risk_columns
        }
        features_df = join_lookups(
            features_df, {(entity, DAY_COLUMN): hot_risk_df}, spread_by=events.columns
        ).withColumns(hot_overrides)
    return features_df.select(*quote_all(rows.columns), *risk_columns)


def _risk_columns(
    partition_column: str, windows: Sequence[int], delay: int
) -> dict[str, Column]:
    columns = {}
    for days in windows:
        labelled, positive = (
            _sum_over_days(name, partition_column, delay + days, delay + 1)
            for name in ("labelled", "positive")
        )
        columns[f"labelled_{days}"] = F.expr(labelled)
        columns[f"risk_{days}"] = F.expr(f"{positive} / greatest({labelled}, 1)")
    return columns


def daily_panel(
    events: DataFrame,
    entity: str,
    time: str,
    amount: str,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Return ``count`` and ``amount`` for every entity and day in the table's date range, zero-filling inactive days.

    ``prev_count_<w>`` and ``prev_amount_<w>`` sum the previous ``w`` days and are null on the first date. Gaps
    between active days are filled after the last shuffle, so the dense panel is never shuffled.
    """
    min_date, max_date = (F.lit(day).cast("date") for day in date_span(events, time))
    has_timestamp = column(time).isNotNull()
    # Events with a null timestamp are excluded from the totals, but their entity still appears in the panel.
    active_days_df = (
        events.filter(all_present(entity))
        .groupBy(quote(entity), F.coalesce(date_of(time), min_date).alias("active_day"))
        .agg(
            F.count_if(has_timestamp).alias("count"),
            F.sum(F.when(has_timestamp, column(amount))).alias("amount"),
        )
    )
    entity_window = Window.partitionBy(quote(entity)).orderBy("active_day")
    date_ranges_df = repartition_by_keys(active_days_df, entity).withColumns(
        {
            "start": F.when(
                F.row_number().over(entity_window) == 1, min_date
            ).otherwise(F.col("active_day")),
            "end": F.coalesce(
                F.date_sub(F.lead("active_day").over(entity_window), 1), max_date
            ),
        }
    )
    panel_df = date_ranges_df.withColumn(
        DAY_COLUMN, F.explode(F.sequence("start", "end"))
    ).selectExpr(
        quote(entity),
        DAY_COLUMN,
        *(
            f"if({DAY_COLUMN} = active_day, coalesce({name}, 0), 0) AS {name}"
            for name in SPEND_MEASURES
        ),
    )
    window_spec = f"PARTITION BY {quote(entity)} ORDER BY {DAY_COLUMN}"
    return panel_df.selectExpr(
        "*",
        *(
            f"sum({name}) OVER ({window_spec} ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING) AS prev_{name}_{days}"
            for name, days in _measures(windows)
        ),
    )


def date_spine(events: DataFrame, time: str) -> DataFrame:
    """Return one row per day from the earliest to the latest event date, including days with no events."""
    bounds_df = events.agg(
        F.min(date_of(time)).alias("first"), F.max(date_of(time)).alias("last")
    )
    return bounds_df.select(F.explode(F.sequence("first", "last")).alias(DAY_COLUMN))
