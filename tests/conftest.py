"""The Spark session and the sample tables that all tests share."""

import os
from pathlib import Path

import pytest

from lineweave.runtime import checkpoints
from lineweave.runtime.files import Folder
from lineweave.runtime.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_scale(spark, monkeypatch):
    """Shrink every size limit, so that a few rows take the routes meant for huge and skewed data."""
    limits = {
        "runtime.checkpoints.BROADCAST_BYTES": -1,
        "runtime.skew.TILE_SIDE": 4,
        "runtime.skew.MAX_TILE_TASKS": 4,
        "runtime.skew.GROUP_ROWS": 6,
        "operators.scopes.CROWDED_SCOPE": 5,
        "operators.scopes.FEW_ROWS": 1,
        "operators.name_index.FEW_LOOSE_QUESTIONS": 0,
        "operators.name_index.FEW_ROWS": 1,
        "operators.links.FEW_ROWS": 1,
        "sinks.import_tables.CHUNK_BYTES": 100,
        "graph.impact.SHALLOW_ROWS": 0,
        "graph.traversal.JUMP_GROWTH": 0,
        "graph.traversal.JUMP_ALLOWANCE": 0,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"lineweave.{name}", value)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Call with a commit number to make the job that reaches it stop, once, just before or after it."""

    def arrange(version: int, after: bool = False) -> None:
        create = Folder.create

        def stopping(folder, name, text):
            if int(Path(name).stem) != version:
                return create(folder, name, text)
            monkeypatch.setattr(Folder, "create", create)
            if after:
                create(folder, name, text)
            raise RuntimeError("stopped by the test")

        monkeypatch.setattr(Folder, "create", stopping)

    return arrange


@pytest.fixture
def saved_rows(spark, monkeypatch):
    """Call to get the number of rows in the largest intermediate result that was saved so far."""
    frame_type, saved = type(spark.range(0)), []

    def recording(save):
        def record(*arguments):
            saved.append(result := save(*arguments))
            return result

        return record

    monkeypatch.setattr(frame_type, "checkpoint", recording(frame_type.checkpoint))
    monkeypatch.setattr(checkpoints, "written", recording(checkpoints.written))
    return lambda: max(frame.count() for frame in saved)
