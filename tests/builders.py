"""Builders for small test inputs. All names and contents are synthetic."""

import io
import warnings
import zipfile
from datetime import datetime, timedelta, timezone
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lineweave.plans.lineage import Options
from lineweave.sources.tables import SCHEMAS

RUN_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)
OPTIONS = Options(RUN_TIME)


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    id_column = arrow_schema.names[0] if arrow_schema.types[0] == pa.int64() else None
    records = [
        (
            {id_column: row_number, **row}
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row))
        )
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema: str, rows):
    """Create a DataFrame from tuples or dicts, given a DDL schema or a table name.

    If a dict omits the leading ID column, it defaults to the 1-based row number.
    """
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_tables(folder, **tables) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def resource(name, origin, resource_type="Database", **overrides) -> dict:
    identity = f"{origin}://{origin}~core.Resource"
    return {
        "name": name,
        "external_id": identity,
        "origin": origin,
        "resource_type": resource_type,
        **overrides,
    }


def make_dataset(identity, place, **overrides) -> dict:
    """Build a dataset hit. The path ``place`` starts with the origin and ends with the dataset name."""
    origin = place.split("/")[0]
    return {
        "external_id": identity,
        "name": place.split("/")[-1],
        "location": f"{origin}://{place}",
        "origin": origin,
        "element_type": "OBJECT",
        "types": ["core.DataSet"],
        **overrides,
    }


def make_element(identity, place, **overrides) -> dict:
    return make_dataset(identity, place, **{"types": ["core.DataElement"], **overrides})


def make_rule(
    src_dataset=".*",
    tgt_dataset=".*",
    tgt_element=".*",
    scores=("-1", "-1"),
    **overrides,
) -> dict:
    return {
        "file_name": "config - Sales.csv",
        "src_resource": "src/app",
        "tgt_resource": "dw",
        "src_dataset": src_dataset,
        "tgt_dataset": tgt_dataset,
        "src_element": ".*",
        "tgt_element": tgt_element,
        "dataset_score": scores[0],
        "element_score": scores[1],
        **overrides,
    }


def make_extras(*columns) -> list[dict]:
    return [{"header": header, "cell": cell} for header, cell in columns]


def make_archive(*members) -> bytes:
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(sheets: dict, shared: bool = False) -> bytes:
    """Build an ``.xlsx`` workbook from lists of rows. ``None`` omits a cell, and integers become numeric cells."""
    shared_strings = []

    def render_cell(cell_ref, value):
        if isinstance(value, int):
            return f'<c r="{cell_ref}"><f>1+1</f><v>{value}</v></c>'
        text = f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r><rPh><t>hint</t></rPh>"
        shared_strings.append(f"<si>{text}</si>")
        body = (
            f't="s"><v>{len(shared_strings) - 1}</v>'
            if shared
            else f't="inlineStr"><is>{text}</is>'
        )
        return f'<c r="{cell_ref}" {body}</c>'

    def render_row(number, values):
        cells = (
            render_cell(f"{col}{number}", value)
            for col, value in zip("ABCDEF", values)
            if value is not None
        )
        return f'<row r="{number}">{"".join(cells)}</row>'

    sheets_xml = ""
    rels_xml = (
        '<Relationship Id="s" Type="urn:x/sharedStrings" Target="sharedStrings.xml"/>'
    )
    parts = []
    for index, (name, rows) in enumerate(sheets.items()):
        sheets_xml += f'<sheet name="{name}" r:id="r{index}"/>'
        rels_xml += (
            f'<Relationship Id="r{index}" Target="worksheets/sheet{9 - index}.xml"/>'
        )
        body = "".join(render_row(*numbered_row) for numbered_row in enumerate(rows, 1))
        parts.append(
            (
                f"xl/worksheets/sheet{9 - index}.xml",
                f'<worksheet xmlns="urn:x">{body}</worksheet>',
            )
        )
    return make_archive(
        (
            "xl/workbook.xml",
            f'<workbook xmlns="urn:x" xmlns:r="urn:r"><sheets>{sheets_xml}</sheets></workbook>',
        ),
        ("xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"),
        ("xl/sharedStrings.xml", f'<sst xmlns="urn:x">{"".join(shared_strings)}</sst>'),
        *parts,
    )
