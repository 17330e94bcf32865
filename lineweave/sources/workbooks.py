"""Read catalog exports from standalone ``.xlsx`` workbooks or ZIP archives of workbooks."""

from __future__ import annotations

import posixpath
import zipfile
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import BinaryIO
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.model import to_problem_rows, require_columns
from lineweave.runtime.checkpoints import checkpoint, lookup, materialize_with_size
from lineweave.sources.archives import loose_and_zipped, read_members

# Default sheet names and column headers of a catalog export.
SHEETS = {
    "resource": "Catalog Source",
    "dataset": "Technical Data Set",
    "element": "Technical Data element",
}
HEADERS = {
    "name": "Name",
    "reference_id": "Reference ID",
    "path": "HierarchicalPath",
    "parent_name": "Parent: Technical Data Set",
}

IS_EXPORT = "endswith(file_name, '.xlsx') OR endswith(file_name, '.zip')"
# Ordering key for max_by: prefer the latest file, then a workbook over an archive, then the lowest file ID.
PRECEDENCE = (
    "struct(modified_at, endswith(file_name, '.xlsx') AS loose, ~file_id AS earlier)"
)

_FILE_LAYOUT_KEYS = ["file_id", "layout"]
_ROW_SCHEMA = "layout string, kind string, row_no int, name string, reference_id string, path string, parent_name string"


@dataclass(frozen=True)
class ExportLayout:
    """Overrides for the default sheet names and column headers in ``SHEETS`` and ``HEADERS``.

    Keys of ``headers`` are column names such as ``path``, optionally scoped to one sheet, as in ``dataset.path``.
    """

    sheets: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        valid_columns = {
            *HEADERS,
            *(f"{kind}.{column}" for kind in SHEETS for column in HEADERS),
        }
        if unknown_keys := (self.sheets.keys() - SHEETS.keys()) | (
            self.headers.keys() - valid_columns
        ):
            raise ValueError(
                f"an export has no such sheet or column: {', '.join(sorted(unknown_keys))}"
            )

    def kinds(self, sheet_name: str) -> list[str]:
        """Return the row kinds mapped to the given sheet."""
        return [
            kind
            for kind, default in SHEETS.items()
            if self.sheets.get(kind, default) == sheet_name
        ]

    def columns(self, kind: str) -> dict[str, str]:
        """Return the mapping of column names to sheet headers for ``kind``."""
        return {
            name: self.headers.get(f"{kind}.{name}", self.headers.get(name, default))
            for name, default in HEADERS.items()
        }


# A single layout, a mapping of named layouts, or None for the default.
Layouts = ExportLayout | Mapping[str, ExportLayout] | None


def _iter_xml_elements(
    workbook: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with workbook.open(part_path) as stream:
        for _, node in ElementTree.iterparse(stream):
            if node.tag.rpartition("}")[2] == tag:
                yield node
                node.clear()


def _extract_text(node: ElementTree.Element) -> str:
    """Return the text of a cell or shared string, excluding formulas and phonetic hints."""
    tag = node.tag.rpartition("}")[2]
    if tag in ("t", "v"):
        return node.text or ""
    return "".join(map(_extract_text, node)) if tag in ("c", "si", "is", "r") else ""


def _sheet_rows(
    workbook: zipfile.ZipFile, part_path: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    row_no = 0
    for row in _iter_xml_elements(workbook, part_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        cells = {}
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            column_no = (
                reduce(
                    lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1,
                    letters,
                    0,
                )
                or column_no + 1
            )
            text = _extract_text(cell)
            cells[column_no] = (
                shared_strings[int(text)] if text and cell.get("t") == "s" else text
            )
        yield row_no, cells


def _read_workbook_rows(
    stream: BinaryIO, layouts: Mapping[str, ExportLayout]
) -> Iterator[dict]:
    """Yield the data rows for each layout, plus one row per sheet (``row_no`` 1) listing the headers found."""
    workbook = zipfile.ZipFile(stream)
    part_paths, shared_strings = {}, []
    for relationship in _iter_xml_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part_path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        part_paths[relationship.attrib["Id"]] = part_path
        if relationship.get("Type", "").endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item)
                for item in _iter_xml_elements(workbook, part_path, "si")
            ]
    for sheet in _iter_xml_elements(workbook, "xl/workbook.xml", "sheet"):
        attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
        header_maps = {
            (layout_name, kind): layout.columns(kind)
            for layout_name, layout in layouts.items()
            for kind in layout.kinds(attributes["name"])
        }
        if header_maps:
            yield from _read_sheet_rows(
                _sheet_rows(workbook, part_paths[attributes["id"]], shared_strings),
                header_maps,
            )


def _read_sheet_rows(
    rows: Iterator[tuple[int, dict]], header_maps: Mapping[tuple[str, str], dict]
) -> Iterator[dict]:
    """Read a sheet in a single pass, applying the header mapping of each ``(layout, kind)`` in ``header_maps``."""
    column_positions: dict[tuple[str, str], dict[str, int]] = {
        key: {} for key in header_maps
    }
    for row_no, cells in rows:
        if row_no == 1:
            header_index = {
                text: column_no
                for column_no, text in sorted(cells.items(), reverse=True)
            }
            column_positions = {
                key: {
                    name: header_index[header]
                    for name, header in header_maps[key].items()
                    if header in header_index
                }
                for key in header_maps
            }
            continue
        for (layout, kind), positions in column_positions.items():
            if values := {
                name: cells[column_no]
                for name, column_no in positions.items()
                if cells.get(column_no)
            }:
                yield {"layout": layout, "kind": kind, "row_no": row_no, **values}
    for (layout, kind), positions in column_positions.items():
        yield {
            "layout": layout,
            "kind": kind,
            "row_no": 1,
            **{name: header_maps[layout, kind][name] for name in positions},
        }


def _decode(stream: BinaryIO, layouts: Mapping[str, ExportLayout]) -> Iterator[dict]:
    try:
        yield from _read_workbook_rows(stream, layouts)
    except (LookupError, ElementTree.ParseError) as error:
        raise ValueError(error) from error


def expand_by_layout(df: DataFrame, layout: Layouts) -> DataFrame:
    """Add a ``layout`` column. With named layouts, repeat each row per layout under ``<layout>/<workspace>``."""
    if not isinstance(layout, Mapping):
        return df.withColumn("layout", F.lit(""))
    exploded_df = df.withColumn("layout", F.explode(F.lit(list(layout))))
    return exploded_df.withColumn("workspace", F.concat_ws("/", "layout", "workspace"))


def select_latest_exports(files_df: DataFrame) -> DataFrame:
    """Return the latest export for each workspace without reading file contents."""
    return (
        files_df.where(IS_EXPORT)
        .groupBy("workspace")
        .agg(
            F.expr(
                f"max_by(struct(file_id, file_name, modified_at), {PRECEDENCE}) AS winner"
            ),
            F.expr("count(*) AS candidate_count"),
        )
        .selectExpr("workspace", "winner.*", "candidate_count")
    )


class Exports:
    """Parsed export files (``file_id``, ``workspace``, ``file_name``, ``modified_at``, ``content``).

    A large file may provide a ``location`` instead of its content. Archive members are listed first, so the
    workbooks in a large archive are distributed across tasks. Each workbook is streamed and parsed once,
    regardless of the number of layouts. Rows are returned per layout; see :func:`expand_by_layout`.
    """

    def __init__(self, files_df: DataFrame, layout: Layouts = None):
        require_columns(
            files_df,
            ("file_id", "workspace", "file_name", "modified_at", "content"),
            "export files",
        )
        layouts = (
            dict(layout)
            if isinstance(layout, Mapping)
            else {"": layout or ExportLayout()}
        )
        workbooks = loose_and_zipped(
            files_df, "file_id", "file_name", ".xlsx", streamed=True
        )
        self._rows = checkpoint(
            read_members(
                workbooks,
                partial(_decode, layouts=layouts),
                _ROW_SCHEMA,
                "workbook",
                4096,
            )
        )
        self._verdicts = materialize_with_size(
            _check_conformance(
                expand_by_layout(files_df.where(IS_EXPORT), layout),
                self._rows,
                list(layouts),
            )
        )

    @classmethod
    def latest(cls, files_df: DataFrame, layout: Layouts = None) -> Exports:
        """Parse only the latest export for each workspace."""
        return cls(
            files_df.join(
                lookup(select_latest_exports(files_df).select("file_id")),
                "file_id",
                "left_semi",
            ),
            layout,
        )

    @property
    def conformance(self) -> DataFrame:
        """The validation ``status`` of each export, with row counts per kind when the status is ``ok``."""
        return self._verdicts.frame.drop("layout")

    @property
    def quarantine(self) -> DataFrame:
        """The exports that are unreadable or missing a required sheet or column."""
        invalid_df = self._verdicts.frame.where("status != 'ok'")
        return to_problem_rows(
            invalid_df,
            "export",
            "file_id",
            "status",
            "to_json(struct(workspace, file_name, error))",
        )

    def rows(self) -> DataFrame:
        """Return the sheet rows of all readable exports. One unreadable workbook excludes its entire archive."""
        return self._rows_where("status != 'unreadable'")

    def sound_rows(self) -> DataFrame:
        """Return the sheet rows of exports that have every sheet and column required for lineage."""
        return self._rows_where("status = 'ok'")

    def _rows_where(self, condition: str) -> DataFrame:
        matching_files = self._verdicts.where(condition).select(
            *_FILE_LAYOUT_KEYS, "workspace"
        )
        return (
            self._rows.where("row_no > 1")
            .join(matching_files.joinable, _FILE_LAYOUT_KEYS)
            .drop("layout", "error")
        )


def _check_conformance(
    files_df: DataFrame, rows_df: DataFrame, layouts: list[str]
) -> DataFrame:
    def has_columns_sql(kind: str, *columns: str) -> str:
        return " AND ".join(
            f"any(kind = '{kind}' AND row_no = 1 AND {column} IS NOT NULL)"
            for column in columns
        )

    # Error rows have a null layout and apply to every layout.
    layout_col = F.explode(
        F.when(F.col("layout").isNull(), F.lit(layouts)).otherwise(F.array("layout"))
    )
    summary_df = (
        rows_df.withColumn("layout", layout_col)
        .groupBy(*_FILE_LAYOUT_KEYS)
        .agg(
            F.expr(f"""CASE WHEN count(error) > 0 THEN 'unreadable'
            WHEN NOT ({" AND ".join(has_columns_sql(kind, "kind") for kind in SHEETS)}) THEN 'missing_sheet'
            WHEN NOT ({has_columns_sql("dataset", "name", "reference_id", "path")}) THEN 'missing_dataset_columns'
            WHEN NOT ({has_columns_sql("element", *HEADERS)}) THEN 'missing_element_columns'
            ELSE 'ok' END AS status"""),
            F.expr("min(error) AS error"),
            *(
                F.expr(f"count_if(kind = '{kind}' AND row_no > 1) AS {kind}_rows")
                for kind in SHEETS
            ),
        )
    )
    return files_df.join(summary_df, _FILE_LAYOUT_KEYS, "left").selectExpr(
        *_FILE_LAYOUT_KEYS,
        "workspace",
        "file_name",
        "modified_at",
        "coalesce(status, 'missing_sheet') AS status",
        "error",
        *(f"IF(status = 'ok', {kind}_rows, NULL) AS {kind}_rows" for kind in SHEETS),
    )
