"""The churn queries stated directly in DuckDB SQL, with no regard for speed. The tests compare the two."""

_CATEGORICAL_COLUMNS = """
    gender seniorcitizen partner dependents phoneservice multiplelines internetservice onlinesecurity onlinebackup
    deviceprotection techsupport streamingtv streamingmovies contract paperlessbilling paymentmethod
""".split()
_NUMERIC_COLUMNS = ["tenuremonths", "monthlycharges", "totalcharges"]

CHURN_TRAINING_VIEWS = (
    "SELECT * FROM telco_demographics LEFT JOIN telco_services USING (customerid)"
)


def _union_all_sql(queries) -> str:
    return f"WITH churn AS ({CHURN_TRAINING_VIEWS}) " + " UNION ALL ".join(
        f"({query})" for query in queries
    )


def _rare_labels_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS category, count(churnvalue) AS labelled_rows,
           count(churnvalue) / (SELECT count(*) FROM churn) AS row_share
    FROM churn WHERE {name} IS NOT NULL GROUP BY {name} HAVING 100 * count(churnvalue) < (SELECT count(*) FROM churn)
    """


def _profile_sql(name: str, role: str) -> str:
    labels = "NULL"
    rare = "NULL"
    number = name if role in ("numeric", "target") else "NULL"
    if role == "categorical":
        labels = f"count(DISTINCT {name})"
        rare = f"(SELECT count(*) FROM ({_rare_labels_sql(name)}))"
    return f"""
    SELECT '{name}' AS column_name, '{role}' AS column_role, count(*) AS row_count,
           count(*) - count({name}) AS missing_count, avg(({name} IS NULL)::INT) AS missing_share,
           {labels}::BIGINT AS distinct_labels, {rare}::BIGINT AS rare_labels,
           min({number}::DOUBLE) AS min_value, max({number}::DOUBLE) AS max_value, avg({number}::DOUBLE) AS mean_value
    FROM churn
    """


def _histogram_sql(name: str) -> str:
    return f"""
    WITH ends AS (SELECT min({name})::DOUBLE AS low, max({name})::DOUBLE AS high FROM churn HAVING count({name}) > 0),
    bins AS (
        SELECT low - 0.5 * (low = high)::INT AS lo, high + 0.5 * (low = high)::INT AS hi, unnest(range(30))::INT AS i
        FROM ends
    )
    SELECT '{name}' AS column_name, i AS bin_index, lo + i * (hi - lo) / 30 AS bin_start,
           lo + (i + 1) * (hi - lo) / 30 AS bin_end,
           (SELECT count({name}) FROM churn WHERE least(floor(30 * ({name} - lo) / (hi - lo)), 29) = i) AS value_count
    FROM bins
    """


def _code(name: str) -> str:
    categories = (
        f"SELECT list_sort(list(DISTINCT {name}), 'ASC', 'NULLS LAST') FROM training"
    )
    return f"(coalesce(list_position(({categories}), {name}), 0) - 1)::INT AS {name}"


def _min_max_scale_sql(name: str) -> str:
    x = f"coalesce({name}, 0)"
    width = f"SELECT CASE WHEN max({x}) = min({x}) THEN 1 ELSE max({x}) - min({x}) END FROM training"
    return f"({x} - (SELECT min({x}) FROM training)) / ({width}) AS {name}"


CHURN_RARE_LABELS = _union_all_sql(map(_rare_labels_sql, _CATEGORICAL_COLUMNS))

CHURN_CARDINALITY = _union_all_sql(
    f"SELECT '{name}' AS column_name, count({name}) AS value_count, count(DISTINCT {name}) AS distinct_count FROM churn"
    for name in _CATEGORICAL_COLUMNS
)

CHURN_DATA_PROFILE = _union_all_sql(
    [
        _profile_sql("customerid", "id"),
        _profile_sql("churnvalue", "target"),
        *(_profile_sql(name, "categorical") for name in _CATEGORICAL_COLUMNS),
        *(_profile_sql(name, "numeric") for name in _NUMERIC_COLUMNS),
    ]
)

CHURN_HISTOGRAMS = _union_all_sql(map(_histogram_sql, _NUMERIC_COLUMNS))

CHURN_PREPROCESS = f"""
WITH churn AS ({CHURN_TRAINING_VIEWS}), training AS (SELECT * FROM churn WHERE churnvalue IS NOT NULL)
SELECT customerid, {", ".join([*map(_code, _CATEGORICAL_COLUMNS), *map(_min_max_scale_sql, _NUMERIC_COLUMNS)])}, churnvalue FROM churn
"""
