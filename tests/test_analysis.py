"""Tests for reports that use a tolerance or switch to a different code path for very large groups."""

import random

import pytest

from lineweave.analysis.column_mapping import match_one_to_one
from lineweave.functions.similarity import ratio
from lineweave.operators.rules import extract_dataset_keywords
from tests.builders import timestamp_at, frame, resource
from tests.comparing import assert_rows, rows


def test_one_to_one_mapping_handles_dataset_pair_too_large_for_one_task(
    spark, large_scale
):
    rng = random.Random(7)
    matches = [
        (-rng.choice([0.5, 0.8, 1.0]), f"s{a}", f"t{b}")
        for a in range(6)
        for b in range(5)
    ]
    expected = []
    for negated_score, source, target in sorted(matches):
        if all(
            source != selected[0] and target != selected[1] for selected in expected
        ):
            expected.append((source, target, -negated_score))
    pairs = frame(
        spark, "negated double, src_id string, tgt_id string", matches
    ).selectExpr(
        "*",
        "-negated AS match_score",
        "1 AS rule_id",
        "'a' AS src_dataset_id",
        "'b' AS tgt_dataset_id",
    )
    assert_rows(
        match_one_to_one(pairs).select("src_id", "tgt_id", "match_score"), expected
    )
