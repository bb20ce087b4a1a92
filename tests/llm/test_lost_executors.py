"""Tests that tasks retried after executor loss produce the same results."""

import pytest

from featureworks.llm import queries
from tests.support import assert_recovers_from_shuffle_loss


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "report",
    [
        queries.sampled_pieces,
        queries.repeated_passages,
        queries.formatted_conversations,
    ],
)
def test_result_is_unchanged_after_partial_shuffle_loss(spark, small_data, report):
    assert_recovers_from_shuffle_loss(report(spark, small_data))
