"""End-to-end pipelines, one package per domain. Each ``queries`` module runs them on a directory of Parquet tables."""

SUBJECTS = (
    "cards",
    "retail",
    "payments",
    "churn",
    "passengers",
    "cover",
    "spend",
    "posts",
)
