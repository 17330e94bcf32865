"""Generate the nodes, containment links, attributes and import records of ETL resources.

A node's id is the slug of its path within the resource, so different names can share an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.text import (
    deduplicate_by_key,
    render_template,
    slash_count,
    slug,
)
from lineweave.model import (
    ID_ATTRIBUTE,
    LINKS_HEADER,
    LINKS_MEMBER,
    NAME_ATTRIBUTE,
    RESOURCE_PARENT_CHILD,
    RESOURCE_ROOT,
)
from lineweave.operators.lineage import NODE_BINDINGS, RUN_KEY
from lineweave.operators.metamodel import get_first_templates
from lineweave.runtime.checkpoints import checkpoint_columnar, lookup
from lineweave.runtime.parallel import deduplicate_and_sort, deduplicate_rows

RESOURCE_KEY = (*RUN_KEY, "resource")
NODE_COLUMNS = ("class_name", "external_id", "name", "parent_id", "parent_class")


def explode_nodes(routed_pairs: DataFrame) -> DataFrame:
    """Explode each routed ETL pair into one row per node, adding ``role``, ``depth`` and ``NODE_COLUMNS``.

    A dataset pair generates its path nodes and a dataset node. An element pair generates an element node.
    """
    parent_path_expr = """CASE WHEN depth > segments THEN node_parent
        WHEN depth > 1 THEN substring_index(folders, '/', depth - 1) END"""
    return (
        routed_pairs.where("is_etl AND NOT rejected")
        .selectExpr("*", f"{slash_count('folders')} + 1 AS segments")
        .selectExpr(
            "*",
            "explode(IF(kind = 'dataset', sequence(1, segments + 1), array(segments + 2))) AS depth",
        )
        .selectExpr(
            "*",
            "IF(depth > segments, kind, 'path') AS role",
            "IF(depth > segments, node_class, split_part(etl_path_types, '/', depth)) AS class_name",
            "IF(depth > segments, node_name, split_part(folders, '/', depth)) AS name",
            f"{slug(parent_path_expr)} AS parent_id",
            """CASE WHEN kind = 'element' THEN etl_dataset_type
                WHEN depth > 1 THEN split_part(etl_path_types, '/', depth - 1) END AS parent_class""",
        )
        .selectExpr("*", f"concat_ws('_', parent_id, {slug('name')}) AS external_id")
    )


def build_node_occurrences(routed_pairs: DataFrame) -> DataFrame:
    """Return one row per rule, pair and generated node, with the ``attributes`` assigned by the rule.

    An attribute rule applies if its rendered template equals the node's name. The last non-empty
    value of each attribute is kept.
    """
    applicable_attributes_expr = f"""filter(
        transform(
            filter(attribute_rules, rule -> {render_template("rule.node_template", NODE_BINDINGS)} = name),
            rule -> named_struct('key', rule.attribute, 'value', {render_template("rule.value_template", NODE_BINDINGS)})),
        attribute -> attribute.value != '')"""
    attributes_expr = f"{deduplicate_by_key('applying', 'key')} AS attributes"
    return (
        explode_nodes(routed_pairs)
        .selectExpr("*", f"{applicable_attributes_expr} AS applying")
        .selectExpr(
            *RUN_KEY,
            "etl_resource AS resource",
            "role",
            "depth",
            *NODE_COLUMNS,
            attributes_expr,
        )
    )


def filter_template_attributes(
    occurrences: DataFrame, templates: DataFrame
) -> DataFrame:
    """Drop attributes that are not columns of the class template, except name and id. Used in strict mode."""
    allowed_keys_expr = f"concat(array('{NAME_ATTRIBUTE}', '{ID_ATTRIBUTE}'), coalesce(header, array()))"
    return occurrences.join(
        lookup(get_first_templates(templates).select("class_name", "header")),
        "class_name",
        "left",
    ).selectExpr(
        "* EXCEPT (attributes, header)",
        f"filter(attributes, attribute -> array_contains({allowed_keys_expr}, attribute.key)) AS attributes",
    )


def nodes(occurrences: DataFrame) -> DataFrame:
    """Return the distinct nodes of each resource."""
    return deduplicate_rows(
        occurrences.selectExpr(*RESOURCE_KEY, "role", *NODE_COLUMNS)
    )


def get_path_nodes(occurrences: DataFrame) -> DataFrame:
    """Return the distinct folder and job nodes that are ancestors of the dataset nodes."""
    return (
        occurrences.where("role = 'path'")
        .selectExpr(*RESOURCE_KEY, "depth", *NODE_COLUMNS)
        .distinct()
    )


def explode_node_attributes(occurrences: DataFrame) -> DataFrame:
    """Return one row per node, attribute and value. Different rules can set different values for an attribute."""
    return (
        occurrences.selectExpr(
            *RESOURCE_KEY,
            *NODE_COLUMNS[:3],
            "inline_outer(attributes) AS (attribute, value)",
        )
        .where("attribute IS NOT NULL")
        .distinct()
    )


def with_parent_links(occurrences: DataFrame, link_labels: DataFrame) -> DataFrame:
    """Add the ``source`` and ``association`` of each node's link from its parent.

    Top-level nodes are children of the resource root. Other links look up their association in the
    metamodel's ``link_labels``, and get null if there is no match.
    """
    return occurrences.join(
        link_labels.withColumnRenamed("child_class", "class_name"),
        ["parent_class", "class_name"],
        "left",
    ).selectExpr(
        "* EXCEPT (association)",
        f"coalesce(parent_id, '{RESOURCE_ROOT}') AS source",
        f"IF(parent_id IS NULL, '{RESOURCE_PARENT_CHILD}', association) AS association",
    )


def containment_links(occurrences: DataFrame, link_labels: DataFrame) -> DataFrame:
    """Return the distinct parent-child links of each resource."""
    return deduplicate_rows(
        with_parent_links(occurrences, link_labels).selectExpr(
            *RESOURCE_KEY, "source", "external_id AS target", "association"
        )
    )


def _cells(*entries: tuple[str, str]) -> str:
    return "array({})".format(
        ", ".join(
            f"named_struct('key', '{key}', 'value', {value})" for key, value in entries
        )
    )


def build_import_records(
    occurrences: DataFrame, link_labels: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return the distinct records of each resource's import files, as sorted non-empty ``cells``.

    A class's ``member`` file contains its template's preset rows and its nodes. Node attributes may
    overwrite the name and id in that file. ``Unnamed`` spreadsheet columns are dropped.
    ``occurrences`` is scanned a second time for its classes, so build it from checkpointed pairs.
    """
    file_name_expr = "concat(class_name, '.csv')"
    node_cells_expr = _cells((NAME_ATTRIBUTE, "name"), (ID_ATTRIBUTE, "external_id"))
    link_cells_expr = _cells(
        *zip(LINKS_HEADER, ("source", "external_id", "association"))
    )
    preset_cells_expr = "transform(preset, (value, at) -> named_struct('key', get(header, at), 'value', value))"
    node_and_link_expr = f"""inline(array(
        struct({file_name_expr} AS member, concat({node_cells_expr}, attributes) AS cells),
        struct('{LINKS_MEMBER}' AS member, {link_cells_expr} AS cells)))"""
    preset_records = (
        occurrences.select(*RESOURCE_KEY, "class_name")
        .distinct()
        .join(
            get_first_templates(templates).selectExpr(
                "class_name", "header", "explode(preset_rows) AS preset"
            ),
            "class_name",
        )
        .selectExpr(
            *RESOURCE_KEY,
            file_name_expr,
            f"coalesce(filter({preset_cells_expr}, cell -> cell.key IS NOT NULL), array())",
        )
    )
    valid_cells_expr = f"filter({deduplicate_by_key('cells', 'key')}, cell -> cell.value != '' AND NOT startswith(cell.key, 'Unnamed'))"
    records = (
        with_parent_links(occurrences, link_labels)
        .selectExpr(*RESOURCE_KEY, node_and_link_expr)
        .union(preset_records)
        .selectExpr(*RESOURCE_KEY, "member", f"sort_array({valid_cells_expr}) AS cells")
    )
    return deduplicate_and_sort(checkpoint_columnar(records))


def pivot_class_records(records: DataFrame, class_name: str) -> DataFrame:
    """Pivot the import records of one class into a wide table, with a column for each attribute in use."""
    class_records = records.where(F.col("member") == f"{class_name}.csv")
    columns = (
        class_records.selectExpr("explode(cells.key) AS key")
        .selectExpr("sort_array(collect_set(key))")
        .first()[0]
    )
    cell_map = F.map_from_entries("cells")
    return class_records.select(
        *RESOURCE_KEY, *(cell_map[column].alias(column) for column in columns)
    )
