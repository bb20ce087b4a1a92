import pytest

from featureworks.session import (
    run_concurrently,
    get_shuffle_partitions,
    using_settings,
)
from tests.support import SimulatedJobFailure, stop


def test_get_shuffle_partitions_uses_aqe_initial_partition_num_when_set(spark):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000"}
    ):
        assert get_shuffle_partitions(spark) == 4000
    assert get_shuffle_partitions(spark) == 8


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(SimulatedJobFailure):
        run_concurrently(spark, [spark.range(3).count, stop])
