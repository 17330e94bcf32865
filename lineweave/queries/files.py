"""Queries that read and write the file formats: rule files, extracts, workbooks, models, templates and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineweave.functions.text import format_cells
from lineweave.operators.metamodel import get_first_templates
from lineweave.plans.reporting import quarantine
from lineweave.plans.workspaces import append_extracts
from lineweave.queries.inputs import Inputs
from lineweave.sinks.link_files import append_links, read_links
from lineweave.sources.bundle_files import KNOWN_CELLS, SERIES, BundleFiles
from lineweave.sources.model_files import (
    ModelDocuments,
    TemplateFiles,
    parse_template_cells,
)
from lineweave.sources.rule_files import RuleFiles
from lineweave.sources.search_pages import SearchExtracts
from lineweave.sources.workbooks import HEADERS, Exports, select_latest_exports

_HIT_COLUMNS = (
    "name",
    "external_id",
    "location",
    "origin",
    "resource_type",
    "array_join(types, ',') AS types",
)


def rule_files_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all valid rule files into a common schema, preserving raw cell values."""
    data = Inputs(spark, sf_dir)
    rule_files = RuleFiles(data["rule_files"])
    quarantine(data.output(), rule_files.quarantine)
    return rule_files.rows().drop("extras")


def rule_attributes_unpivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot rule attributes to one row per rule record and attribute column."""
    return RuleFiles(Inputs(spark, sf_dir)["rule_files"]).attribute_rules()


def search_extracts_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per hit from all readable search extracts."""
    data = Inputs(spark, sf_dir)
    extracts = SearchExtracts(data["extract_files"])
    quarantine(data.output(), extracts.quarantine)
    return extracts.hits().selectExpr(
        "file_id", "page_no", "hit_no", "workspace", "file_name", *_HIT_COLUMNS
    )


def search_extracts_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all fetched extract files in arrival order and return each workspace's accumulated hits."""
    data = Inputs(spark, sf_dir)
    store = append_extracts(data["extract_files"], data.output())
    return store.read("hits").selectExpr(
        "workspace", "file_name", "position", *_HIT_COLUMNS
    )


def truncated_search_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find saved search pages that failed or contain fewer hits than the service reported."""
    return SearchExtracts(Inputs(spark, sf_dir)["extract_files"]).faulty_pages()


def _sheet_rows(data: Inputs, extension: str) -> DataFrame:
    exports = Exports(data["export_files"].where(f"endswith(file_name, '{extension}')"))
    quarantine(data.output(), exports.quarantine.where("reason = 'unreadable'"))
    return exports.rows()


def workbooks_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the resource, dataset and element rows from all standalone workbooks."""
    return _sheet_rows(Inputs(spark, sf_dir), ".xlsx").select(
        "file_id", "kind", "row_no", *HEADERS
    )


def workbook_archives_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the sheet rows from the workbooks in all export archives."""
    rows = _sheet_rows(Inputs(spark, sf_dir), ".zip")
    return rows.select("file_id", "member_no", "kind", "row_no", "member", *HEADERS)


def export_conformance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each export has the sheets and columns required to infer lineage."""
    return Exports(Inputs(spark, sf_dir)["export_files"]).conformance.drop(
        "file_name", "modified_at", "error"
    )


def latest_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest export in each workspace's landing directory."""
    return select_latest_exports(Inputs(spark, sf_dir)["export_files"])


def metamodel_files_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the classes and associations from all standalone and zipped model documents."""
    data = Inputs(spark, sf_dir)
    documents = ModelDocuments(data["model_files"])
    quarantine(data.output(), documents.quarantine)
    return documents.definitions()


def class_templates_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the header and cells of the first template found for each class."""
    data = Inputs(spark, sf_dir)
    template_files = TemplateFiles(data["model_files"])
    quarantine(data.output(), template_files.quarantine)
    return parse_template_cells(get_first_templates(template_files.candidates()))


def links_csv_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the stored links to one CSV directory in two batches and read them back."""
    data = Inputs(spark, sf_dir)
    output_dir = data.output()
    for links in data.two_loads("catalog_links", "loaded_at"):
        append_links(links, output_dir)
    return read_links(spark, output_dir)


def bundles_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the links and ETL records from the import ZIPs of previous runs."""
    data = Inputs(spark, sf_dir)
    bundles = BundleFiles(data["bundle_files"])
    tables = bundles.read()
    quarantine(data.output(), bundles.quarantine, tables.misfits)
    record_expr = f"{format_cells('cells')} AS record"
    return tables.rows().selectExpr(
        "file_id",
        "member",
        "int(row_no)",
        *SERIES,
        "run_stamp",
        *KNOWN_CELLS,
        record_expr,
    )
