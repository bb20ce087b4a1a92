"""Test recovery from executor loss, where lost shuffle outputs are recomputed and combined with surviving ones."""

import pytest

from featureworks.evaluation.ranking import threshold_curve
from featureworks.operators.sampling import shuffle_positions, with_row_key
from featureworks.plans.cards.features import transaction_features
from featureworks.sources.tables import read_table
from tests.support import assert_recovers_from_shuffle_loss

TRANSFORMS = {
    "salted joins": transaction_features,
    "running totals": lambda df: threshold_curve(
        df, label="tx_fraud", score="transaction_id"
    ),
    "random order": lambda df: shuffle_positions(
        with_row_key(df, "key"), ["key"], 0, "place"
    ),
}


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", TRANSFORMS)
def test_result_is_unchanged_after_partial_shuffle_loss(spark, awkward_data, name):
    assert_recovers_from_shuffle_loss(
        TRANSFORMS[name](
            read_table(spark, awkward_data, "card_transactions").repartition(8)
        )
    )
