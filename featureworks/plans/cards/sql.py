"""The card queries stated directly in DuckDB SQL, with no regard for speed. The tests compare the two."""

from featureworks.operators.behaviour import WINDOWS

_WEEKEND_FLAG = (
    "CASE WHEN isodow(tx_datetime) IN (6, 7) THEN 1 ELSE 0 END AS tx_during_weekend"
)
_NIGHT_FLAG = "CASE WHEN hour(tx_datetime) < 6 OR hour(tx_datetime) > 20 THEN 1 ELSE 0 END AS tx_during_night"
_DATED_CTE = "dated AS (SELECT *, tx_datetime::DATE AS d FROM card_transactions WHERE tx_datetime IS NOT NULL)"


def _format_per_window(template: str) -> str:
    return ",\n".join(template.format(w=days) for days in WINDOWS)


DAILY_VOLUME = "SELECT tx_datetime::DATE AS tx_date, count(*) AS tx_count FROM card_transactions GROUP BY 1"

DAILY_VOLUME_CHANGES = f"""
WITH {_DATED_CTE},
calendar AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS tx_date FROM dated)
SELECT tx_date, count(d) AS tx_count, count(d) - lag(count(d)) OVER (ORDER BY tx_date) AS count_change
FROM calendar LEFT JOIN dated ON d = tx_date GROUP BY tx_date
"""

DAILY_FRAUD_CARDS = """
SELECT tx_datetime::DATE AS tx_date, count(*) AS fraud_count, count(DISTINCT customer_id) AS fraud_cards
FROM card_transactions WHERE tx_fraud = 1 GROUP BY 1
"""

FRAUD_CLASS_BALANCE = """
SELECT tx_fraud, count(*) AS tx_count, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM card_transactions GROUP BY 1
"""

FRAUD_SHARE_BY_PERIOD = f"""
SELECT *, 100 * tx_count / sum(tx_count) OVER (PARTITION BY tx_during_weekend, tx_during_night) AS percentage
FROM (SELECT {_WEEKEND_FLAG}, {_NIGHT_FLAG}, tx_fraud, count(*) AS tx_count FROM card_transactions GROUP BY ALL)
"""

_RISK_COLUMNS = _format_per_window("""
count(h.tx_fraud) FILTER (h.d >= t.d - 7 - {w}) AS nb_tx_window_{w},
coalesce(avg(h.tx_fraud) FILTER (h.d >= t.d - 7 - {w}), 0) AS term_risk_{w}""")

TERMINAL_DAILY_RISK = f"""
WITH {_DATED_CTE}
SELECT t.terminal_id, t.d AS tx_date, {_RISK_COLUMNS}
FROM (SELECT DISTINCT terminal_id, d FROM dated WHERE terminal_id IS NOT NULL) t
LEFT JOIN dated h ON h.terminal_id = t.terminal_id AND h.d BETWEEN t.d - 37 AND t.d - 8
GROUP BY ALL
"""


def _features(spend_columns: str) -> str:
    """Each transaction against its card's history ``h`` up to the same instant."""
    return f"""
    WITH {_DATED_CTE},
    spend AS (
        SELECT t.customer_id, t.tx_datetime, {_format_per_window(spend_columns)}
        FROM (SELECT DISTINCT customer_id, tx_datetime, d FROM dated) t
        JOIN dated h ON h.customer_id = t.customer_id AND h.d >= t.d - 30 AND h.tx_datetime <= t.tx_datetime
        GROUP BY t.customer_id, t.tx_datetime
    )
    SELECT dated.* EXCLUDE (d), {_WEEKEND_FLAG}, {_NIGHT_FLAG},
           spend.* EXCLUDE (customer_id, tx_datetime), risk.* EXCLUDE (terminal_id, tx_date)
    FROM dated JOIN spend USING (customer_id, tx_datetime)
    JOIN ({TERMINAL_DAILY_RISK}) risk ON risk.terminal_id = dated.terminal_id AND risk.tx_date = d
    """


CARD_FRAUD_FEATURES = _features("""
avg(coalesce(h.tx_amount, 0)) FILTER (h.d >= t.d - {w}) AS cust_avg_amount_{w},
count(*) FILTER (h.d >= t.d - {w}) AS cust_cnt_tx_{w}""")

_LEGACY_SPEND = _features(
    """
coalesce(sum(h.tx_amount) FILTER (h.d BETWEEN t.d - {w} AND t.d - 1), 0) + sum(h.tx_amount) FILTER (h.d = t.d)
    / count(*) FILTER (h.d = t.d OR (h.d >= t.d - {w} AND h.tx_amount > 0)) AS cust_avg_amount_{w},
count(*) FILTER (h.d = t.d OR (h.d >= t.d - {w} AND h.tx_amount > 0)) AS cust_cnt_tx_{w}"""
)

CARD_FRAUD_FEATURES_LEGACY = f"""
WITH span AS (SELECT min(tx_datetime)::DATE AS first, max(tx_datetime)::DATE AS last FROM card_transactions)
SELECT * REPLACE (
    CASE WHEN tx_datetime::DATE > (SELECT first FROM span) THEN nb_tx_window_1 END AS nb_tx_window_1,
    CASE WHEN tx_datetime::DATE > (SELECT first FROM span) THEN nb_tx_window_1 END AS nb_tx_window_7,
    CASE WHEN tx_datetime::DATE > (SELECT first FROM span) THEN nb_tx_window_30 END AS nb_tx_window_30,
    term_risk_1 AS term_risk_7
)
FROM ({_LEGACY_SPEND}) WHERE tx_datetime::DATE < (SELECT last FROM span)
"""

_PANEL_COLUMNS = _format_per_window(
    """
(sum(tx_count) OVER (history ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING))::BIGINT AS prev_count_{w},
sum(total_amount) OVER (history ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) AS prev_amount_{w}"""
)

CARD_DAILY_PANEL = f"""
WITH {_DATED_CTE},
grid AS (
    SELECT customer_id, unnest((SELECT generate_series(min(d), max(d), INTERVAL 1 DAY) FROM dated))::DATE AS d
    FROM (SELECT DISTINCT customer_id FROM card_transactions WHERE customer_id IS NOT NULL)
),
panel AS (
    SELECT customer_id, d AS tx_date, count(transaction_id) AS tx_count, coalesce(sum(tx_amount), 0) AS total_amount
    FROM grid LEFT JOIN dated USING (customer_id, d) GROUP BY ALL
)
SELECT *, {_PANEL_COLUMNS} FROM panel WINDOW history AS (PARTITION BY customer_id ORDER BY tx_date)
"""

_TRAILING_FRAME = (
    "OVER (history RANGE BETWEEN {w} * 86400000000 - 1 PRECEDING AND CURRENT ROW)"
)
_TRAILING_COLUMNS = _format_per_window(
    f"count(*) {_TRAILING_FRAME} AS trailing_count_{{w}}, "
    f"avg(coalesce(tx_amount, 0)) {_TRAILING_FRAME} AS trailing_avg_{{w}}"
)

CARD_TRAILING_SPEND = f"""
SELECT transaction_id, customer_id, tx_datetime, tx_amount, {_TRAILING_COLUMNS}
FROM card_transactions WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY epoch_us(tx_datetime))
"""

CARD_GROUP_FUNCTION = """
WITH measures AS (
    SELECT customer_id, count(*)::DOUBLE AS length,
           last(tx_amount ORDER BY tx_datetime, transaction_id) FILTER (tx_amount IS NOT NULL) AS last_amount,
           CASE WHEN count(DISTINCT tx_time_days) FILTER (tx_amount IS NOT NULL) > 1
                THEN regr_slope(tx_amount, tx_time_days) END AS slope
    FROM card_transactions WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL GROUP BY 1
)
SELECT * FROM measures UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (length, last_amount, slope))
"""

CARD_SPENDING_TREND = CARD_GROUP_FUNCTION

CARD_FEATURE_CORRELATIONS = f"""
WITH used AS (
    SELECT row_number() OVER () AS row, COLUMNS('^(tx_amount|tx_fraud|tx_during_.*|cust_.*|nb_.*|term_.*)$')::DOUBLE
    FROM ({CARD_FRAUD_FEATURES}) WHERE tx_datetime BETWEEN TIMESTAMP '2019-05-25' AND TIMESTAMP '2019-06-16'
),
cells AS MATERIALIZED (UNPIVOT used ON COLUMNS(* EXCLUDE (row)) INTO NAME name VALUE x)
SELECT a.name AS column_a, b.name AS column_b,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (row) GROUP BY 1, 2
"""

CARD_TEMPORAL_SPLIT = f"""
WITH {_DATED_CTE},
used AS (
    SELECT DISTINCT *, tx_datetime BETWEEN TIMESTAMP '2019-05-25' AND TIMESTAMP '2019-06-01' AS in_training
    FROM dated WHERE customer_id IS NOT NULL AND terminal_id IS NOT NULL
),
counted AS (SELECT *, d - (SELECT min(d) FROM used WHERE in_training) AS day FROM used)
SELECT transaction_id, tx_datetime, customer_id, tx_fraud, CASE WHEN in_training THEN 'train' ELSE 'test' END AS split
FROM counted t
WHERE in_training OR (day BETWEEN 14 AND 20 AND NOT EXISTS (
    SELECT 1 FROM counted f
    WHERE f.customer_id = t.customer_id AND f.tx_fraud = 1 AND (f.in_training OR f.day BETWEEN 6 AND t.day - 8)
))
"""

CARD_SPLIT_SUMMARY = f"""
SELECT split, count(*) AS row_count, count(tx_fraud) AS labelled_count, count(*) FILTER (tx_fraud = 1) AS fraud_count,
       min(tx_datetime) AS first_datetime, max(tx_datetime) AS last_datetime
FROM ({CARD_TEMPORAL_SPLIT}) GROUP BY split
"""

TOP_CARDS_PER_DAY = f"""
WITH {_DATED_CTE}
SELECT d AS tx_date, (row_number() OVER (PARTITION BY d ORDER BY max(tx_amount) DESC, customer_id))::INT AS card_rank,
       customer_id, max(tx_amount) AS max_score, max(tx_fraud) AS tx_fraud
FROM dated WHERE customer_id IS NOT NULL AND tx_amount IS NOT NULL GROUP BY d, customer_id QUALIFY card_rank <= 100
"""


def _scores_sql(score: str) -> str:
    return f"""
    SELECT tx_datetime::DATE AS d, customer_id, {score} AS score, tx_fraud AS label FROM card_transactions
    WHERE tx_datetime IS NOT NULL AND customer_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_fraud IS NOT NULL
    """


def _card_precision_sql(score: str) -> str:
    """Walk through the dates in order, carrying the list of blocked cards along."""
    return f"""
    WITH RECURSIVE
    cards AS (SELECT d, customer_id, max(score) AS score, max(label) = 1 AS fraud FROM ({_scores_sql(score)}) GROUP BY ALL),
    days AS (
        SELECT row_number() OVER (ORDER BY d) AS step, d,
               list(customer_id ORDER BY score DESC, customer_id) AS ranking,
               coalesce(list(customer_id) FILTER (fraud), []) AS defrauded
        FROM cards GROUP BY d
    ),
    walk(step, tx_date, at_large, caught, blocked) AS (
        SELECT 0::BIGINT, NULL::DATE, []::BIGINT[], []::BIGINT[], []::BIGINT[]
        UNION ALL
        SELECT step, d, [card FOR card IN defrauded IF NOT list_contains(gone, card)],
               list_intersect([card FOR card IN ranking IF NOT list_contains(gone, card)][:100], defrauded), gone
        FROM (SELECT days.*, walk.blocked || walk.caught AS gone FROM walk JOIN days ON days.step = walk.step + 1)
    )
    SELECT tx_date, len(at_large) AS fraud_cards, len(caught) AS detected_cards, len(caught) / 100 AS card_precision,
           sum(len(caught)) OVER () / (100 * count(*) OVER ()) AS mean_card_precision
    FROM walk WHERE step > 0
    """


def ranking_quality_sql(scored: str, group: str) -> str:
    """Counts, ROC AUC by the rank-sum formula and average precision of rows with ``label`` and ``score``."""
    return f"""
    SELECT {group}, count(*) AS row_count, count(*) FILTER (label = 1) AS fraud_count,
           (avg(mid_rank) FILTER (label = 1) - (fraud_count + 1) / 2) / nullif(row_count - fraud_count, 0) AS roc_auc,
           avg(fraud_share) FILTER (label = 1) AS average_precision
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               avg(label) OVER (PARTITION BY {group} ORDER BY score DESC) AS fraud_share
        FROM ({scored}) WHERE label IS NOT NULL AND NOT isnan(score)
        WINDOW rising AS (PARTITION BY {group} ORDER BY score)
    ) GROUP BY {group}
    """


CARD_PRECISION_AT_K = _card_precision_sql("tx_amount")

CARD_PRECISION_WITHOUT_BLOCKING = f"""
WITH ranked AS (
    SELECT d, max(label) = 1 AS fraud, row_number() OVER (PARTITION BY d ORDER BY max(score) DESC, customer_id) AS place
    FROM ({_scores_sql("tx_amount")}) GROUP BY d, customer_id
),
days AS (
    SELECT d AS tx_date, count(*) FILTER (fraud) AS fraud_cards,
           count(*) FILTER (fraud AND place <= 100) AS detected_cards
    FROM ranked GROUP BY d
)
SELECT *, detected_cards / 100 AS card_precision, avg(detected_cards / 100) OVER () AS mean_card_precision FROM days
"""

CARD_PERFORMANCE_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS scorer, round_even(max(roc_auc), 3) AS roc_auc,
           round_even(max(average_precision), 3) AS average_precision,
           (SELECT round_even(max(mean_card_precision), 3) FROM ({_card_precision_sql(score)})) AS card_precision
    FROM ({ranking_quality_sql(f"SELECT *, true AS everything FROM ({_scores_sql(score)})", "everything")})
    """ for name, score in {"amount": "tx_amount", "constant": "0.5::DOUBLE"}.items())

FRAUD_BINARY_CONFUSION = """
WITH used AS (
    SELECT tx_fraud = 1 AS actual, tx_amount > 200 AS predicted
    FROM card_transactions WHERE tx_fraud IS NOT NULL AND tx_amount IS NOT NULL
),
recalls AS (SELECT avg((actual = predicted)::INT) AS recall FROM used GROUP BY actual)
SELECT count(*) FILTER (NOT actual AND NOT predicted) AS tn, count(*) FILTER (NOT actual AND predicted) AS fp,
       count(*) FILTER (actual AND NOT predicted) AS fn, count(*) FILTER (actual AND predicted) AS tp,
       avg((actual = predicted)::INT) AS accuracy, (SELECT avg(recall) FROM recalls) AS balanced_accuracy
FROM used
"""

FRAUD_THRESHOLD_CURVE = """
WITH alerts AS (
    SELECT DISTINCT tx_amount AS threshold,
           count(*) FILTER (tx_fraud = 1) OVER falling AS tp, count(*) FILTER (tx_fraud <> 1) OVER falling AS fp
    FROM card_transactions WHERE tx_amount IS NOT NULL AND tx_fraud IS NOT NULL
    WINDOW falling AS (ORDER BY tx_amount DESC)
)
SELECT *, tp / (tp + fp) AS precision_score, tp / nullif(max(tp) OVER (), 0) AS recall_score,
       fp / nullif(max(fp) OVER (), 0) AS false_positive_rate
FROM alerts
"""

EXACT_MONTHLY_AUC = ranking_quality_sql(
    """
    SELECT date_trunc('month', tx_datetime)::DATE AS month_start, tx_amount AS score, tx_fraud AS label
    FROM card_transactions WHERE tx_datetime IS NOT NULL
    """,
    "month_start",
)
