"""In-memory reference parsers for the input file formats, using only the standard library."""

import csv
import io
import json
import re
import zipfile
import zlib
from xml.etree import ElementTree

RULE_HEADERS = {
    "src_resource": "Source Resource",
    "src_dataset": "Source Dataset",
    "src_element": "Source Element",
    "tgt_resource": "Target Resource",
    "tgt_dataset": "Target Dataset",
    "tgt_element": "Target Element",
    "dataset_score": "Dataset Match Score",
    "element_score": "Element Match Score",
    "etl_resource": "ETL Resource Name",
    "etl_path": "ETL Path",
    "etl_path_types": "ETL Path Types",
    "etl_dataset_type": "ETL Dataset Type",
    "etl_dataset_name": "ETL Dataset Name",
    "etl_element_type": "ETL Element Type",
    "etl_element_name": "ETL Element Name",
}
SHEETS = {
    "Catalog Source": "resource",
    "Technical Data Set": "dataset",
    "Technical Data element": "element",
}
COLUMNS = ("Name", "Reference ID", "HierarchicalPath", "Parent: Technical Data Set")
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    KeyError,
    ValueError,
    ElementTree.ParseError,
)
CSV_CELL_PATTERN = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!"))([^,\r\n]*)(,|\r?\n|\Z)')


def parse_csv_records(text):
    """Parse CSV text, skipping blank lines. Return an empty list if a quoted field is unterminated."""
    records, record, offset = [], [], 0
    while offset < len(text) or record:
        if not (cell := CSV_CELL_PATTERN.match(text, offset)):
            return []
        if record or cell[0].strip("\r\n"):
            record.append((cell[1] or "").replace('""', '"') + cell[2])
        if cell[3] != "," and record:
            records.append(record)
            record = []
        offset = cell.end()
    return records


def parse_rule_rows(file):
    header, *records = parse_csv_records(file["content"].removeprefix("\ufeff")) or [[]]
    if not set(list(RULE_HEADERS.values())[:8]) <= set(header):
        return
    column_indexes = sorted(
        {name: index for index, name in enumerate(header)}.items(),
        key=lambda entry: entry[1],
    )
    for row_no, record in enumerate(records, 1):
        cells = {
            name: record[index] if index < len(record) else ""
            for name, index in column_indexes
        }
        yield {
            **file,
            "row_no": row_no,
            "rule_id": (file["file_id"], row_no),
            **{column: cells.get(name, "") for column, name in RULE_HEADERS.items()},
            "extras": [
                {"at": index + 1, "header": name, "cell": cells[name]}
                for name, index in column_indexes
                if ":" in name
            ],
        }


def try_parse_json(content):
    try:
        return json.loads(content)
    except ValueError:
        return None


def get_nested_field(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_pages(file):
    content = try_parse_json(file["content"])
    return enumerate(content if isinstance(content, list) else [], 1)


def parse_search_hits(file):
    keys = {
        "name": "name",
        "external_id": "externalId",
        "location": "location",
        "origin": "origin",
    }
    for page_no, page in parse_pages(file):
        for hit_no, hit in enumerate(get_nested_field(page, "hits", "hits") or [], 1):
            yield {
                **file,
                "page_no": page_no,
                "hit_no": hit_no,
                **{
                    column: get_nested_field(hit, "sourceAsMap", f"core.{key}")
                    for column, key in keys.items()
                },
                "resource_type": get_nested_field(
                    hit, "sourceAsMap", "core.resourceType"
                ),
                "types": get_nested_field(hit, "sourceAsMap", "type"),
                "element_type": "OBJECT",
            }


def resolve_canonical_name(name, override):
    """Resolve ``name`` using an optional (canonical name, custom name) override.

    The custom name resolves to the canonical name, and the overridden canonical name to None.
    """
    return (
        {override[0]: None, override[1]: override[0]}.get(name, name)
        if override
        else name
    )


def parse_workbook(content, layout):
    """Return (header, rows) keyed by sheet kind. Each row is (row number, values in ``COLUMNS`` order)."""
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def read_xml_part(name):
        return ElementTree.fromstring(workbook.read(f"xl/{name}"))

    shared_strings = (
        ["".join(item.itertext()) for item in read_xml_part("sharedStrings.xml")]
        if "xl/sharedStrings.xml" in workbook.namelist()
        else []
    )
    targets = {
        relation.get("Id"): relation.get("Target")
        for relation in read_xml_part("_rels/workbook.xml.rels")
    }
    sheets = {}
    for sheet in read_xml_part("workbook.xml").findall(".//{*}sheet"):
        if kind := SHEETS.get(
            resolve_canonical_name(sheet.get("name"), layout.get("sheet"))
        ):
            relation = next(
                value for key, value in sheet.items() if key.endswith("}id")
            )
            grid = {}
            for cell in read_xml_part(targets[relation]).findall(".//{*}c"):
                column, row_no = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r")).groups()
                text = "".join(cell.itertext())
                grid.setdefault(int(row_no), {})[column] = (
                    shared_strings[int(text)] if cell.get("t") == "s" else text
                )
            header = {
                resolve_canonical_name(text, layout.get(kind)): column
                for column, text in reversed(grid.pop(1, {}).items())
            }
            rows = [
                (row_no, [cells.get(header.get(name)) or None for name in COLUMNS])
                for row_no, cells in grid.items()
            ]
            sheets[kind] = header, [row for row in rows if any(row[1])]
    return sheets


def parse_export(file, **layout):
    """Return an export's validation status and its rows as (member number, kind, row number, member, *values)."""
    try:
        workbooks = (
            [("", file["content"])]
            if file["file_name"].endswith(".xlsx")
            else members(file["content"], ".xlsx")
        )
        workbooks = [
            (name, parse_workbook(content, layout)) for name, content in workbooks
        ]
    except READ_ERRORS:
        return "unreadable", []
    headers, rows = {}, []
    for member_no, (member, sheets) in enumerate(workbooks, 1):
        for kind, (header, sheet_rows) in sheets.items():
            headers.setdefault(kind, set()).update(header)
            rows += [
                (member_no, kind, row_no, member, *values)
                for row_no, values in sheet_rows
            ]
    if len(headers) < len(SHEETS):
        return "missing_sheet", rows
    if not headers["dataset"] >= set(COLUMNS[:3]):
        return "missing_dataset_columns", rows
    return (
        "ok" if headers["element"] >= set(COLUMNS) else "missing_element_columns"
    ), rows


def members(content, suffix):
    archive = zipfile.ZipFile(io.BytesIO(content))
    return [
        (info.filename, archive.read(info))
        for info in archive.infolist()
        if info.filename.endswith(suffix)
    ]


def read_documents(files, suffix):
    """Yield (file path, member, content) for standalone files and ZIP members ending in ``suffix``, in path order."""
    for file in sorted(files, key=lambda file: file["file_path"]):
        if file["file_path"].endswith(suffix):
            yield file["file_path"], "", file["content"]
        elif file["file_path"].endswith(".zip") and zipfile.is_zipfile(
            io.BytesIO(file["content"])
        ):
            yield from (
                (file["file_path"], *member)
                for member in members(file["content"], suffix)
            )


def join_non_null(items):
    return (
        None if items is None else ",".join(item for item in items if item is not None)
    )


def parse_model_definitions(files):
    deduplicated_models = {}
    for path, member, content in read_documents(files, ".json"):
        if isinstance(
            get_nested_field(model := try_parse_json(content), "packageName"), str
        ):
            deduplicated_models[member or (path,)] = path, member, model
    for path, member, model in deduplicated_models.values():
        for kind, key in (("class", "classes"), ("association", "associations")):
            for position, entry in enumerate(model.get(key) or [], 1):
                name = (
                    None
                    if get_nested_field(entry, "name") is None
                    else f"{model['packageName']}.{entry['name']}"
                )
                endpoints = get_nested_field(entry, "fromClass"), get_nested_field(
                    entry, "toClass"
                )
                list_fields = join_non_null(
                    get_nested_field(entry, "superClasses")
                ), join_non_null(get_nested_field(entry, "associationKinds"))
                yield path, member, kind, position, name, list_fields[
                    0
                ], *endpoints, list_fields[1]


def parse_template_cells(files):
    documents = [
        document for document in read_documents(files, ".csv") if "/" not in document[1]
    ]
    templates_by_class = {}
    for path, member, content in sorted(
        documents, key=lambda doc: (doc[0].rpartition("/")[0], bool(doc[1]), doc[0])
    ):
        templates_by_class.setdefault(
            (member or path.split("/")[-1])[:-4], (path, content)
        )
    for class_name, (path, content) in templates_by_class.items():
        header, *records = list(
            filter(
                None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
            )
        ) or [[]]
        for row_no, record in enumerate([[], *records]):
            for index, column in enumerate(header):
                yield class_name, row_no, index + 1, column, (
                    record[index] or None if index < len(record) else None
                ), path
