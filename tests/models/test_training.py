import pytest

from featureworks.models.training import choose_partition_count


@pytest.mark.parametrize("rows", [1, 200_000, 2_249_999, 2_499_999, 12_000_000, 10**10])
def test_training_partition_size_is_bounded(rows):
    assert rows / choose_partition_count(rows) < 281_250
