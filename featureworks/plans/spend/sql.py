"""The spend queries stated in DuckDB SQL, which finds the least-squares residuals by Gram-Schmidt steps.

The tests compare the two. The inputs are assumed to be independent of each other.
"""

from featureworks.plans.spend.customers import ENGAGEMENT_FEATURES, SPEND_COLUMN


def _build_residuals_sql() -> str:
    """Centre all columns, then take each input in turn out of the columns after it."""
    names = [*ENGAGEMENT_FEATURES, SPEND_COLUMN]
    centred = ", ".join(f"{name} - avg({name}) OVER () AS {name}" for name in names)
    query = (
        f"SELECT {centred} FROM shop_customers WHERE {' + '.join(names)} IS NOT NULL"
    )
    query = f"SELECT *, {SPEND_COLUMN} AS off_mean FROM ({query})"
    for place, x in enumerate(ENGAGEMENT_FEATURES, start=1):
        rest = (
            f"{y} - {x} * sum({x} * {y}) OVER () / sum({x} * {x}) OVER () AS {y}"
            for y in names[place:]
        )
        query = f"SELECT off_mean, {', '.join(rest)} FROM ({query})"
    return f"SELECT off_mean, {SPEND_COLUMN} AS residual FROM ({query})"


SPEND_ERROR_METRICS = f"WITH errors AS ({_build_residuals_sql()}) " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS predictor, count(*) AS row_count, avg(abs({error})) AS mae, avg({error} ** 2) AS mse,
           sqrt(mse) AS rmse
    FROM errors
    """ for name, error in {"linear": "residual", "mean": "off_mean"}.items()
)

SPEND_RESIDUAL_DISTRIBUTION = f"""
WITH errors AS MATERIALIZED ({_build_residuals_sql()}),
shape AS (
    SELECT min(residual) AS low, (max(residual) - low) / 50 AS width, stddev_samp(residual) * count(*) ** -0.2 AS h
    FROM errors HAVING count(*) >= 6
),
numbered AS (SELECT *, unnest(range(50))::INT AS bin_index FROM shape),
bins AS (SELECT *, low + bin_index * width AS bin_start, low + (bin_index + 1) * width AS bin_end FROM numbered)
SELECT bin_index, bin_start, bin_end,
       (SELECT count(*) FROM errors WHERE residual >= bin_start AND (residual < bin_end OR bin_index = 49))
           AS residual_count,
       (SELECT avg(exp(-0.5 * ((residual - bin_start - width / 2) / h) ** 2)) FROM errors) / (h * sqrt(2 * pi()))
           AS density
FROM bins
"""
