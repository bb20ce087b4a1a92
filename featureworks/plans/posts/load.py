"""Load exported posts into the warehouse."""

from pyspark.sql import DataFrame

from featureworks.sources.escaped import EscapedTextFormat
from featureworks.sources.warehouse import Warehouse

POST_SCHEMA = "tweet_id bigint, text string"
EXPORT_FORMAT = EscapedTextFormat(delimiter=",", null_marker=r"\N", header=True)

POSTS = "posts"


def load_posts(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite and return the posts table. Any malformed record fails the load without committing any data."""
    return warehouse.replace(
        POSTS, EXPORT_FORMAT.read(warehouse.spark, path, POST_SCHEMA)
    )
