"""The cover type queries stated directly in DuckDB SQL, with no regard for speed. The tests compare the two."""

from featureworks.plans.cover.cells import COVER_TYPES, FEATURES

_PREDICTIONS_CTE = """
judged AS (
    SELECT cover_type AS actual,
           CASE WHEN elevation < 2550 THEN 3 WHEN elevation < 3000 THEN 2 WHEN elevation < 3300 THEN 1 ELSE 7 END guess
    FROM cover_cells WHERE elevation IS NOT NULL AND cover_type IS NOT NULL
)
"""

COVER_CONFUSION_MATRIX = f"""
WITH {_PREDICTIONS_CTE}
SELECT range::INT AS actual_type,
       {", ".join(f"count(*) FILTER (guess = {kind}) AS predicted_{kind}" for kind in COVER_TYPES)}
FROM range(1, 8) LEFT JOIN judged ON actual = range GROUP BY 1
"""

COVER_CLASS_REPORT = f"""
WITH {_PREDICTIONS_CTE},
classes AS (
    SELECT kind, (SELECT coalesce(avg((actual = kind)::INT), 0) FROM judged WHERE guess = kind) AS p,
           (SELECT coalesce(avg((guess = kind)::INT), 0) FROM judged WHERE actual = kind) AS r,
           (SELECT count(*) FROM judged WHERE actual = kind) AS n
    FROM (SELECT actual AS kind FROM judged UNION SELECT guess FROM judged)
),
scores AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM classes),
report(class_label, precision_score, recall_score, f1_score, support) AS (
    SELECT kind::VARCHAR, p, r, f, n FROM scores
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM scores
    UNION ALL SELECT 'weighted avg', wavg(p, n), wavg(r, n), wavg(f, n), sum(n)::BIGINT FROM scores
    UNION ALL SELECT 'accuracy', a, a, a, n FROM (SELECT avg((actual = guess)::INT) AS a, count(*) AS n FROM judged)
)
SELECT * FROM report WHERE EXISTS (SELECT 1 FROM judged)
"""

_DISTANCE = " + ".join(
    f"(q.{name}::BIGINT - e.{name}) * (q.{name}::BIGINT - e.{name})"
    for name in FEATURES
)

COVER_KNN = f"""
WITH neighbours AS (
    SELECT q.cell_id, e.cover_type, {_DISTANCE} AS distance
    FROM cover_cells q JOIN cover_cells e ON q.cover_type IS NULL AND e.cover_type IS NOT NULL
    WHERE distance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q.cell_id ORDER BY distance, e.cell_id) <= 5
)
SELECT cell_id, cover_type AS predicted_cover_type, count(*)::INT AS votes,
       max(max(distance)) OVER (PARTITION BY cell_id) AS farthest_distance
FROM neighbours GROUP BY cell_id, cover_type
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY count(*) DESC, cover_type) = 1
"""
