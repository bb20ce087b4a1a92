"""Streaming PII detection for posts."""

from pyspark.sql.streaming import StreamingQuery

from featureworks.operators.pii import PiiScanner
from featureworks.plans.posts.load import POST_SCHEMA
from featureworks.sources.warehouse import Warehouse
from featureworks.streaming.runner import Arrivals, start_append_query

FLAGGED_POSTS = "flagged_posts"


def flag_arriving_posts(
    warehouse: Warehouse, arrivals: Arrivals, scanner: PiiScanner = PiiScanner()
) -> StreamingQuery:
    """Write the ID and detected PII types of each post that contains PII. The post text is not stored."""
    posts = arrivals.read(warehouse.spark, POST_SCHEMA)
    flagged_posts = scanner.with_kinds(
        posts.filter(scanner.holds_any("text")), "text"
    ).drop("text")
    return start_append_query(warehouse, FLAGGED_POSTS, arrivals, flagged_posts)
