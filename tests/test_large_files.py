"""Files that no task may hold whole: streamed archives, CSV chunks and JSON pieces. All are made up for the tests."""

import io
import json
import random
import zipfile

import pytest
from pyspark.sql import functions as F
from lineweave.sources.folders import read_workspace_files
from lineweave.sources.workbooks import Exports
from tests.builders import make_archive, frame, make_workbook
from tests.comparing import assert_rows, rows


@pytest.fixture
def every_file_is_large(monkeypatch):
    limits = {
        "folders.LOADED_BYTES": 0,
        "archives.UNPACKED_BYTES": 0,
        "bundle_files.CHUNK_BYTES": 7,
    }
    for name, value in (limits | {"search_pages.PIECE_BYTES": 61}).items():
        monkeypatch.setattr(f"lineweave.sources.{name}", value)


def write_and_list_files(spark, folder, named, **options):
    """Write (path, content) pairs as files, and list them with their number in ``named`` as ``file_id``."""
    for number, (path, content) in enumerate(named, 1):
        (file := folder / str(number) / path).parent.mkdir(parents=True)
        file.write_bytes(content)
    listed = read_workspace_files(spark, str(folder), in_place=True, **options)
    return listed.withColumns(
        {"file_id": F.expr("bigint(workspace)"), "workspace": F.lit("w")}
    )


def test_streamed_workbooks_give_the_rows_of_loaded_ones(spark, tmp_path, request):
    book = make_workbook(
        {"Technical Data Set": [["Name"], *([f"table {row}"] for row in range(500))]},
        shared=True,
    )
    named = [
        ("a b%.xlsx", book),
        ("b.zip", make_archive(("1.xlsx", book), ("2.xlsx", book))),
        ("c.zip", book[:900]),
    ]
    named.append(("d.zip", make_archive(("1.xlsx", book), ("2.xlsx", b"junk"))))
    loaded = Exports(write_and_list_files(spark, tmp_path / "loaded", named))
    request.getfixturevalue("every_file_is_large")
    streamed = Exports(write_and_list_files(spark, tmp_path / "streamed", named))
    assert streamed.rows().count() == 1500
    assert_rows(streamed.rows(), rows(loaded.rows()))
    assert_rows(
        streamed.conformance.where("status = 'unreadable'").select("file_id"),
        [(3,), (4,)],
    )


def make_edge_case_pages(count: int) -> list:
    """Pages whose texts look like the JSON around them."""
    dice = random.Random(count)

    def hit() -> dict:
        name = "".join(
            dice.choices(
                ['"', "\\", "\\" * 70, "]},{", ",", "[", "é🙂", "name"],
                k=dice.randint(0, 6),
            )
        )
        return {"sourceAsMap": {"core.name": name, "type": [name, None]}}

    pages = [
        {"hits": {"totalHits": 3, "hits": [hit() for _ in range(dice.randint(0, 4))]}}
        for _ in range(count)
    ]
    return [*pages, None, 7, "],[", [[], {}], *pages[:2]]
