"""Resolve parent-child class associations and class templates from the catalog's metamodel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.model import PARENT_CHILD, require_columns
from lineweave.operators.rules import filter_etl_rules
from lineweave.runtime.checkpoints import lookup


class Metamodel:
    """Model documents (``package_name``, ``classes``, ``associations``), with load order given by ``model_id``."""

    def __init__(self, models: DataFrame):
        self._models = require_columns(
            models,
            ("model_id", "package_name", "classes", "associations"),
            "metamodels",
        )

    def _entries(self, column: str) -> DataFrame:
        return (
            self._models.selectExpr(
                "model_id", "package_name", f"posexplode({column}) AS (at, entry)"
            )
            .selectExpr(
                "struct(model_id, at) AS load_order",
                "concat(package_name, '.', entry.name) AS full_name",
                "entry.*",
            )
            .where("full_name IS NOT NULL")
        )

    def classes(self) -> DataFrame:
        """Return each declared class, with its own name and its direct superclass names in ``answers_to``.

        If a class is defined more than once, the last definition is used.
        """
        return (
            self._entries("classes")
            .groupBy(F.expr("full_name AS class_name"))
            .agg(
                F.expr(
                    "max_by(coalesce(super_classes, array()), load_order) AS super_classes"
                )
            )
            .selectExpr(
                "class_name",
                "array_union(array(class_name), array_compact(super_classes)) AS answers_to",
            )
        )

    def hierarchy(self) -> DataFrame:
        """Return one row per declared class and matching name (its own or a direct superclass's)."""
        return self.classes().selectExpr(
            "class_name", "explode(answers_to) AS matches_as"
        )

    def containment(self, class_pairs: DataFrame) -> DataFrame:
        """Return the ``association`` for each distinct ``parent_class`` and ``child_class``, or null if none matches.

        The first matching parent-child association in load order takes precedence, even over a more specific one.
        """
        classes = self.classes()
        associations = self._entries("associations").where(
            f"array_contains(kinds, '{PARENT_CHILD}')"
        )
        candidate_pairs = class_pairs.select("parent_class", "child_class").distinct()
        for class_column, endpoint_column in (
            ("parent_class", "from_class"),
            ("child_class", "to_class"),
        ):
            candidate_pairs = candidate_pairs.join(
                classes.withColumnRenamed("class_name", class_column),
                class_column,
                "left",
            ).selectExpr(
                "* EXCEPT (answers_to)",
                f"explode(coalesce(answers_to, array({class_column}))) AS {endpoint_column}",
            )
        return (
            candidate_pairs.join(associations, ["from_class", "to_class"], "left")
            .groupBy("parent_class", "child_class")
            .agg(F.expr("min_by(full_name, load_order) AS association"))
        )

    def link_labels(self, rules: DataFrame) -> DataFrame:
        """Return a :meth:`containment` lookup table for every parent-child class pair that ``rules`` can produce.

        Extra path types are ignored, so any class in the path may be the dataset node's parent.
        """
        dataset_parent_pairs = filter_etl_rules(rules).selectExpr(
            "explode(split(etl_path_types, '/'))", "coalesce(etl_dataset_type, '')"
        )
        return lookup(
            self.containment(get_nested_class_pairs(rules).union(dataset_parent_pairs))
        )


def get_nested_class_pairs(rules: DataFrame) -> DataFrame:
    """Return the adjacent parent-child pairs in each ETL rule's sequence of classes."""
    class_chain_expr = "concat(split(etl_path_types, '/'), array(coalesce(etl_dataset_type, ''), coalesce(etl_element_type, '')))"
    return (
        filter_etl_rules(rules)
        .selectExpr(f"{class_chain_expr} AS chain")
        .selectExpr(
            "chain", "posexplode(slice(chain, 2, size(chain))) AS (at, child_class)"
        )
        .selectExpr("chain[at] AS parent_class", "child_class")
    )


def get_first_templates(templates: DataFrame) -> DataFrame:
    """Return the template with the lowest ``template_id`` for each class."""
    require_columns(
        templates,
        ("template_id", "class_name", "header", "preset_rows"),
        "class templates",
    )
    struct_fields = ", ".join(
        column for column in templates.columns if column != "class_name"
    )
    first_templates = templates.groupBy("class_name").agg(
        F.expr(f"min_by(struct({struct_fields}), template_id) AS chosen")
    )
    return first_templates.selectExpr("class_name", "chosen.*")
