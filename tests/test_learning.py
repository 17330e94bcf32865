"""Tests that evaluate the trained models on held-out data."""

from statistics import mean

import pytest

from lineweave.learning.acceptance import train_acceptance_model
from tests.brute_force import files
from tests.brute_force.inference import DATASET_FLOW, score
from tests.builders import frame
from tests.comparing import rows


@pytest.mark.parametrize(
    "verdicts",
    [[None, None], [True, True], [True, False, None]],
    ids=["none", "alike", "mixed"],
)
def test_acceptance_model_handles_few_or_no_labels(spark, tmp_path, verdicts):
    reviews_df = frame(
        spark,
        "match_reviews",
        [{"association": DATASET_FLOW, "accepted": label} for label in verdicts],
    )
    ((probability,),) = rows(
        train_acceptance_model(reviews_df, str(tmp_path))
        .read("scores")
        .select("probability")
        .distinct()
    )
    assert 0 <= probability <= 1
