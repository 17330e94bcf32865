"""Readers for a template folder's metamodel JSON documents and class template CSVs, standalone or zipped.

Both readers take rows of ``file_path`` and binary ``content``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.documents import csv_records, utf8_text, whole_json
from lineweave.functions.text import last_segment, parent_path
from lineweave.model import to_problem_rows
from lineweave.operators.metamodel import Metamodel
from lineweave.runtime.checkpoints import checkpoint
from lineweave.sources.archives import loose_and_zipped

_MODEL_SCHEMA = """packageName variant,
    classes array<struct<name: string, superClasses: array<string>>>,
    associations array<struct<name: string, fromClass: string, toClass: string, associationKinds: array<string>>>"""
_CLASSES_SCHEMA = "array<struct<name: string, super_classes: array<string>>>"
_ASSOCIATIONS_SCHEMA = "array<struct<name: string, from_class: string, to_class: string, kinds: array<string>>>"


class ModelDocuments:
    """The JSON documents of a template folder. Documents without a package name are not treated as models."""

    def __init__(self, files_df: DataFrame):
        self._documents = checkpoint(
            loose_and_zipped(files_df, "file_path", "file_path", ".json")
            .selectExpr("* EXCEPT (content)", f"{utf8_text('content')} AS text")
            .selectExpr(
                "file_path",
                "member_no",
                "member",
                f"coalesce(error, IF({whole_json('text', 'string')} IS NULL, 'damaged JSON', NULL)) AS error",
                f"from_json(text, '{_MODEL_SCHEMA}') AS model",
            )
        )

    @property
    def quarantine(self) -> DataFrame:
        """Error records for corrupt documents and archives."""
        return to_problem_rows(
            self._documents.where("error IS NOT NULL"),
            "model file",
            "file_path",
            "error",
            "member",
        )

    def models(self) -> DataFrame:
        """Return one row per model, keeping the last archive member of each name. ``model_id`` is the load order."""
        return (
            self._documents.where(
                "error IS NULL AND schema_of_variant(model.packageName) = 'STRING'"
            )
            .groupBy("member", F.expr("IF(member_no = 0, file_path, '')"))
            .agg(
                F.expr(
                    "max_by(struct(file_path, member_no, model), struct(file_path, member_no)) AS last"
                )
            )
            .selectExpr(
                "last.file_path",
                "member",
                "struct(last.file_path, last.member_no) AS model_id",
                "CAST(last.model.packageName AS string) AS package_name",
                f"CAST(last.model.classes AS {_CLASSES_SCHEMA}) AS classes",
                f"CAST(last.model.associations AS {_ASSOCIATIONS_SCHEMA}) AS associations",
            )
        )

    def metamodel(self) -> Metamodel:
        """Build the metamodel used to label containment links."""
        return Metamodel(checkpoint(self.models()))

    def definitions(self) -> DataFrame:
        """Return one flattened row per class and association, with its position in its document."""

        def build_entries_expr(column: str, kind: str, *field_exprs: str) -> str:
            field_names = ("super_classes", "from_class", "to_class", "kinds")
            fields = ", ".join(
                f"'{name}', CAST({expr} AS string)"
                for name, expr in zip(field_names, field_exprs)
            )
            return f"""coalesce(transform({column}, (item, at) -> named_struct(
                'item_kind', '{kind}', 'position', at + 1, 'name', concat(package_name, '.', item.name), {fields}
            )), array())"""

        classes = build_entries_expr(
            "classes",
            "class",
            "array_join(item.super_classes, ',')",
            "NULL",
            "NULL",
            "NULL",
        )
        associations = build_entries_expr(
            "associations",
            "association",
            "NULL",
            "item.from_class",
            "item.to_class",
            "array_join(item.kinds, ',')",
        )
        return self.models().selectExpr(
            "file_path", "member", f"inline(concat({classes}, {associations}))"
        )


class TemplateFiles:
    """The ``<class>.csv`` files of a template folder: standalone at any depth, or at the root of an archive."""

    def __init__(self, files_df: DataFrame):
        file_name_expr = f"IF(member_no = 0, {last_segment('file_path')}, member)"
        self._found = checkpoint(
            loose_and_zipped(files_df, "file_path", "file_path", ".csv")
            .where("member IS NULL OR NOT contains(member, '/')")
            .withColumn("records", csv_records(F.expr(utf8_text("content"))))
            .selectExpr(
                "file_path",
                "member",
                f"left({file_name_expr}, length({file_name_expr}) - 4) AS class_name",
                f"struct({parent_path('file_path')}, member_no > 0, file_path, member_no) AS template_id",
                "get(records, 0) AS header",
                "slice(records, 2, size(records)) AS preset_rows",
                "coalesce(error, IF(records IS NULL, 'damaged CSV', NULL)) AS error",
            )
        )

    @property
    def quarantine(self) -> DataFrame:
        """Error records for corrupt templates and archives."""
        return to_problem_rows(
            self._found.where("error IS NOT NULL"),
            "template file",
            "file_path",
            "error",
            "member",
        )

    def candidates(self) -> DataFrame:
        """Return readable templates. ``template_id`` is the search order: folder, standalone before zipped, path."""
        return self._found.where("error IS NULL").drop("error", "member")


def parse_template_cells(templates_df: DataFrame) -> DataFrame:
    """Explode each template into one row per record and header column. Row 0 represents the header."""
    return (
        templates_df.selectExpr(
            "*", "posexplode(array_prepend(preset_rows, array(''))) AS (row_no, record)"
        )
        .selectExpr("*", "posexplode(header) AS (at, column_name)")
        .selectExpr(
            "class_name",
            "row_no",
            "at + 1 AS column_no",
            "column_name",
            "nullif(get(record, at), '') AS value",
            "file_path",
        )
    )
