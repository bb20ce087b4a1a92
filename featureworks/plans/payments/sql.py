"""The payment queries stated directly in DuckDB SQL, with no regard for speed. The tests compare the two."""

from featureworks.plans.cards.sql import ranking_quality_sql

_UNPIVOTED_VALUES = """
SELECT payment_id, column_name, nullif(x, 'NaN') AS x
FROM (SELECT payment_id, COLUMNS(* EXCLUDE (payment_id))::DOUBLE FROM anon_payments)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (payment_id))))
"""

PAYMENT_DESCRIBE = f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM ({_UNPIVOTED_VALUES}) GROUP BY column_name
"""

PAYMENT_CORRELATIONS = f"""
WITH cells AS ({_UNPIVOTED_VALUES}),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM cells a JOIN cells b USING (payment_id)
)
SELECT column_a, column_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY column_a, column_b
"""

LARGEST_FRAUD_PAYMENTS = """
SELECT payment_id, time_seconds, amount FROM anon_payments
WHERE fraud_class = 1 AND NOT isnan(amount) ORDER BY amount DESC, payment_id LIMIT 100
"""

FRAUD_RANKING_QUALITY = ranking_quality_sql(
    f"""
    SELECT column_name AS score_column, x AS score, fraud_class AS label
    FROM ({_UNPIVOTED_VALUES}) JOIN anon_payments USING (payment_id) WHERE column_name NOT IN ('time_seconds', 'fraud_class')
    """,
    "score_column",
)

_LOG_ODDS = "-2 " + " ".join(
    f"{'-' if number % 2 else '+'} v{number} / {number}" for number in range(1, 29)
)

OWN_MODEL_SCORING = f"""
SELECT payment_id, CASE WHEN NOT isnan(z) THEN 1 / (1 + exp(-z)) END AS score, (score > 0.5)::INT AS prediction
FROM (SELECT payment_id, {_LOG_ODDS} AS z FROM anon_payments)
"""

NAMED_FUNCTION_QUERY = """
SELECT payment_id, amount, 2 * amount AS code_amount, 2 * amount AS sql_amount FROM anon_payments
"""
