"""Schemas and a reader for the input tables, stored as ``<name>.parquet`` in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "asset_hits": """hit_id bigint, external_id string, name string, location string, origin string,
        class_type string, element_type string, types array<string>, scanned_time timestamp""",
    "resource_hits": """hit_id bigint, name string, external_id string, origin string, resource_type string,
        scanned_time timestamp""",
    "lineage_rules": """rule_id bigint, file_name string, src_resource string, src_dataset string, src_element string,
        tgt_resource string, tgt_dataset string, tgt_element string, dataset_score string, element_score string,
        etl_resource string, etl_path string, etl_path_types string, etl_dataset_type string, etl_dataset_name string,
        etl_element_type string, etl_element_name string, extras array<struct<header: string, cell: string>>""",
    "catalog_links": "resource_name string, src_id string, tgt_id string, association string, loaded_at timestamp",
    "match_reviews": """review_id bigint, association string, src_path string, src_name string, tgt_path string,
        tgt_name string, accepted boolean, reviewed_at timestamp""",
    "metamodels": """model_id bigint, package_name string,
        classes array<struct<name: string, super_classes: array<string>>>,
        associations array<struct<name: string, from_class: string, to_class: string, kinds: array<string>>>""",
    "class_templates": "template_id bigint, class_name string, header array<string>, preset_rows array<array<string>>",
    "rule_files": "file_id bigint, workspace string, file_name string, content string",
    "extract_files": "file_id bigint, workspace string, file_name string, content string",
    "export_files": "file_id bigint, workspace string, file_name string, modified_at timestamp, content binary",
    "model_files": "file_path string, content binary",
    "bundle_files": "file_id bigint, workspace string, file_name string, folder string, content binary",
}


@dataclass(frozen=True)
class Tables:
    """Reads a table by name with its declared schema: ``tables["asset_hits"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
