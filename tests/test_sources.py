"""Tests for the file readers. All files, including the corrupt ones, are synthetic."""

import json

from lineweave.operators.metamodel import get_first_templates
from lineweave.sources.model_files import (
    ModelDocuments,
    TemplateFiles,
    parse_template_cells,
)
from lineweave.sources.workbooks import ExportLayout, Exports, select_latest_exports
from tests.builders import make_archive, timestamp_at, frame, make_workbook
from tests.comparing import assert_rows

COLUMNS = ["Name", "Reference ID", "HierarchicalPath", "Parent: Technical Data Set"]


def files(spark, table, *contents):
    return frame(
        spark,
        table,
        [
            {"workspace": "w", "file_name": "f", "content": content}
            for content in contents
        ],
    )


def exports(spark, *export_files):
    records = [
        {
            "workspace": "w",
            "file_name": name,
            "modified_at": timestamp_at(0),
            "content": content,
        }
        for name, content in export_files
    ]
    return frame(spark, "export_files", records)


def test_exports_parse_and_validate_workbooks_and_archives(spark):
    dataset_rows = [
        ["HierarchicalPath", "Name", "Name", "Reference ID"],
        ["a/b", " <b> ", "x", 12],
        [None, "", "only"],
        [None, "c"],
    ]
    dataset_sheets = {
        "Notes": [["Name"], ["n"]],
        "Catalog Source": [],
        "Technical Data Set": dataset_rows,
    }
    element_sheets = {"Technical Data element": [COLUMNS, ["e"]]}
    files_df = exports(
        spark,
        (
            "split.zip",
            make_archive(
                ("in/1.xlsx", make_workbook(dataset_sheets)),
                ("read.me", b""),
                ("2.xlsx", make_workbook(element_sheets, shared=True)),
            ),
        ),
        ("whole.xlsx", make_workbook(dataset_sheets | element_sheets, shared=True)),
        ("part.xlsx", make_workbook(element_sheets)),
        (
            "narrow.xlsx",
            make_workbook(
                dataset_sheets
                | {
                    "Technical Data Set": [COLUMNS],
                    "Technical Data element": [COLUMNS[:3]],
                }
            ),
        ),
        (
            "spoilt.zip",
            make_archive(
                ("1.xlsx", make_workbook(dataset_sheets | element_sheets)),
                ("2.xlsx", b"junk"),
            ),
        ),
        ("cut.xlsx", make_workbook(dataset_sheets)[:200]),
        ("empty.zip", make_archive()),
        ("ignored.XLSX", make_workbook(dataset_sheets | element_sheets)),
    )
    parsed = Exports(files_df)
    expected_statuses = [
        "ok",
        "ok",
        "missing_sheet",
        "missing_element_columns",
        "unreadable",
        "unreadable",
        "missing_sheet",
    ]
    assert_rows(
        parsed.conformance.select("file_id", "status"), enumerate(expected_statuses, 1)
    )
    expected_rows = [
        ("dataset", 2, " <b> ", "12", "a/b"),
        ("dataset", 4, "c", None, None),
        ("element", 2, "e", None, None),
    ]
    assert_rows(
        parsed.rows().select(
            "file_id", "kind", "row_no", "name", "reference_id", "path"
        ),
        [(file_id, *row) for file_id in (1, 2) for row in expected_rows]
        + [(3, *expected_rows[2])],
    )
    assert_rows(
        parsed.rows().where("file_id = 1").select("member_no", "member").distinct(),
        [(1, "in/1.xlsx"), (2, "2.xlsx")],
    )
    assert_rows(
        select_latest_exports(files_df).select("file_id", "candidate_count"), [(2, 7)]
    )


def test_exports_support_custom_sheet_and_column_names(spark):
    layout = ExportLayout({"dataset": "Tables"}, {"name": "Title"})
    parsed = Exports(
        exports(spark, ("a.xlsx", make_workbook({"Tables": [["Title"], ["T"]]}))),
        layout,
    )
    assert_rows(parsed.rows().select("kind", "name"), [("dataset", "T")])


def test_model_documents_parse_definitions_and_quarantine_corrupt_files(spark):
    def make_model_json(package):
        return json.dumps(
            {"packageName": package, "classes": [{"name": "A", "superClasses": []}]}
        ).encode()

    model_files = [
        ("m.json", make_model_json("loose")),
        (
            "b.zip",
            make_archive(
                ("m.json", make_model_json("early")),
                ("m.json", make_model_json("last")),
                ("m.json", b"{"),
            ),
        ),
        ("a.zip", make_archive(("m.json", make_model_json("replaced")))),
        ("number.json", make_model_json(7)),
        ("list.json", b"[" + make_model_json("listed") + b"]"),
        ("trailing.json", make_model_json("trailing") + b" x"),
        ("broken.zip", b"junk"),
    ]
    documents = ModelDocuments(frame(spark, "model_files", model_files))
    assert_rows(
        documents.definitions().select("file_path", "member", "name", "super_classes"),
        [("m.json", "", "loose.A", ""), ("b.zip", "m.json", "last.A", "")],
    )
    assert_rows(
        documents.quarantine.select("subject_id"),
        zip(["b.zip", "trailing.json", "broken.zip"]),
    )


def test_template_search_order(spark):
    model_files = [
        (
            "t/a.zip",
            make_archive(
                ("A.csv", "zipped"),
                ("B.csv", 'x,y\n\n"1,",\n2'),
                ("deep/C.csv", "nested"),
            ),
        ),
        ("t/A.csv", b"loose\n"),
        ("t/sub/B.csv", b"deeper\n"),
        ("t/D.csv", b""),
    ]
    cells_df = parse_template_cells(
        get_first_templates(
            TemplateFiles(frame(spark, "model_files", model_files)).candidates()
        )
    )
    records = [(0, None, None), (1, "1,", None), (2, "2", None)]
    expected = [
        ("B", row_no, name, value)
        for row_no, *values in records
        for name, value in zip("xy", values)
    ]
    assert_rows(
        cells_df.select("class_name", "row_no", "column_name", "value"),
        [("A", 0, "loose", None), *expected],
    )
