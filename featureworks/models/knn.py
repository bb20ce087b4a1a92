"""K-nearest neighbours classification by majority vote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column, feature_array
from featureworks.operators.neighbours import NeighbourSearch


def find_neighbours(
    df: DataFrame,
    train_df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    search: NeighbourSearch = NeighbourSearch(),
    *,
    exclude_self: bool = False,
) -> DataFrame:
    """Find each row's nearest neighbours in ``train_df`` using unscaled features.

    The result has ``key`` and the columns produced by the neighbour join.
    """
    vector = feature_array(features).alias("vector")
    query_df = df.select(column(key).alias("query_id"), vector)
    labelled_df = train_df.select(
        column(key).alias("neighbour_id"), column(label).alias("label"), vector
    )
    return search.join(
        query_df, labelled_df, exclude_self=exclude_self
    ).withColumnRenamed("query_id", key)


def majority_vote(neighbours: DataFrame, key: str) -> DataFrame:
    """Return the most frequent label per ``key`` as ``prediction``, with ``votes`` and ``farthest_distance``.

    Ties resolve to the lowest label.
    """
    votes_df = neighbours.groupBy(key, "label").agg(
        F.count("*").alias("votes"), F.max("squared_distance").alias("distance")
    )
    majority = F.min(F.struct((-F.col("votes")).alias("against"), "label"))
    return votes_df.groupBy(key).agg(
        majority["label"].alias("prediction"),
        (-majority["against"]).cast("int").alias("votes"),
        F.max("distance").alias("farthest_distance"),
    )
