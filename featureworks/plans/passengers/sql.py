"""The passenger queries stated directly in DuckDB SQL, with no regard for speed. The tests compare the two."""

PASSENGER_NULL_PROFILE = """
WITH counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM passengers)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
SELECT *, missing_count / nullif((SELECT count(*) FROM passengers), 0) AS missing_share,
       CASE WHEN missing_count > 0 THEN rank() OVER (ORDER BY missing_count DESC, column_name) END::INT AS missing_rank
FROM counts
"""


def _bin_sql(name: str, bins: int, last: int) -> str:
    low = f"min({name}) OVER ()"
    high = f"max({name}) OVER ()"
    return f"""
    CASE WHEN {name} IS NULL THEN NULL WHEN {low} = {high} THEN 0
         ELSE least(floor({bins} * ({name} - {low}) / ({high} - {low})), {last}) END::INT AS {name}_encoded
    """


def _encoded(is_alone: str, last_age_bin: int, last_fare_bin: int) -> str:
    return f"""
    WITH ports AS (SELECT embarked FROM passengers WHERE embarked <> '' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
    filled AS (
        SELECT * REPLACE (
            coalesce(age, median(age) OVER ()) AS age,
            coalesce(nullif(embarked, ''), (SELECT embarked FROM ports)) AS embarked
        ) FROM passengers
    )
    SELECT passengerid, survived, pclass, sibsp + parch + 1 AS family_size, ({is_alone})::INT AS is_alone,
           CASE embarked WHEN 'S' THEN 0 WHEN 'C' THEN 1 ELSE 2 END AS embarked_encoded,
           CASE sex WHEN 'male' THEN 0 ELSE 1 END AS sex_encoded,
           {_bin_sql("age", 5, last_age_bin)}, {_bin_sql("fare", 4, last_fare_bin)}
    FROM filled
    """


PASSENGER_FEATURES = _encoded("family_size = 1", last_age_bin=4, last_fare_bin=3)

PASSENGER_FEATURES_LEGACY = _encoded("family_size > 1", last_age_bin=5, last_fare_bin=4)

_MARGIN = "(w_constant + w_pclass * pclass + w_sex * sex + w_family_size * family_size)"

SURVIVAL_PERCEPTRON = f"""
WITH RECURSIVE used AS (
    SELECT pclass, CASE sex WHEN 'male' THEN 0 ELSE 1 END AS sex, sibsp + parch + 1 AS family_size,
           CASE survived WHEN 1 THEN 1 ELSE -1 END AS y
    FROM passengers WHERE survived + pclass + sibsp + parch IS NOT NULL
),
weights(epoch, w_constant, w_pclass, w_sex, w_family_size) AS (
    SELECT 0, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT epoch + 1, w_constant + coalesce(sum(y), 0), w_pclass + coalesce(sum(y * pclass), 0),
           w_sex + coalesce(sum(y * sex), 0), w_family_size + coalesce(sum(y * family_size), 0)
    FROM weights LEFT JOIN used ON y * {_MARGIN} <= 0
    WHERE epoch < 30 GROUP BY epoch, w_constant, w_pclass, w_sex, w_family_size
),
judged AS (
    SELECT *, (SELECT count(*) FROM used WHERE ({_MARGIN} > 0) = (y = 1)) AS correct_rows FROM weights WHERE epoch > 0
)
SELECT *, row_number() OVER (ORDER BY correct_rows DESC, epoch) = 1 AS is_best FROM judged
"""
