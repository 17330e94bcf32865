"""Tests for lineage review jobs: discovery, bundle verification, drift and personal data. All input is synthetic."""

import json
import random

import pytest
from lineweave.analysis.personal_data import label_elements
from lineweave.queries.inputs import Inputs
from tests import tiny_catalog
from tests.builders import make_dataset, make_element, frame, write_tables


def table(path: str, *columns: str) -> list[dict]:
    return [
        make_dataset(path, path),
        *(make_element(f"{path}/{column}", f"{path}/{column}") for column in columns),
    ]


def make_inputs(spark, folder, **tables) -> Inputs:
    return Inputs(spark, write_tables(folder, **tiny_catalog.TABLES | tables))


def test_malformed_personal_data_pattern_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="malformed patterns: mail\\("):
        label_elements(make_inputs(spark, tmp_path).assets(), {"email": "mail("})
