"""Row-by-row reference implementation of catalog preparation, matching and ETL routing."""

import math
import os.path
import re
from collections import defaultdict, namedtuple
from difflib import SequenceMatcher
from functools import cache, cached_property

Asset = namedtuple("Asset", "id path name")
Pair = namedtuple("Pair", "rule_id src tgt score parent")
Node = namedtuple(
    "Node",
    "resource role depth class_name id name parent_id parent_class path attributes",
)

PLACEHOLDER_PATTERN = re.compile(r"\{(name|s_dataset|t_dataset|s_element|t_element)\}")
PATTERN_COLUMNS = ("src_dataset", "src_element", "tgt_dataset", "tgt_element")
DATASET_FLOW = "core.DataSetDataFlow"
ELEMENT_FLOW = "core.DirectionalDataFlow"
RUN_TIMESTAMP = "20250401000000"


def group_by(items, key, value=lambda item: item):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(value(item))
    return groups


def get_path_root(path):
    return (path or "").split("/")[0]


@cache
def score(source, target):
    if source is None or target is None:
        return None
    return 1.0 if source == target else SequenceMatcher(None, source, target).ratio()


@cache
def try_compile_regex(text):
    try:
        return re.compile(f"^{text}$", re.IGNORECASE)
    except re.error:
        return None


def compile_rule_pattern(text, **names):
    return try_compile_regex(
        PLACEHOLDER_PATTERN.sub(
            lambda match: re.escape(names.get(match[1], match[0])), text
        )
    )


def render_template(template, **names):
    for token, name in names.items():
        template = template.replace(f"{{{token}}}", name)
    return template


def tokens(pair):
    dataset_pair = pair.parent or pair
    names = {
        "name": pair.src.name,
        "s_dataset": dataset_pair.src.name,
        "t_dataset": dataset_pair.tgt.name,
    }
    return (
        names | {"s_element": pair.src.name, "t_element": pair.tgt.name}
        if pair.parent
        else names
    )


def threshold(raw_value):
    text = raw_value.strip()
    try:
        return float(text or 0) if text.isascii() and "_" not in text else None
    except ValueError:
        return None


def derive_lineage_name(file_name):
    name = re.sub(
        r"(?i)config[-_ ]*", "", os.path.splitext(file_name.split("/")[-1])[0]
    ).strip()
    return name if len(name) > 1 else f"Lineage ({RUN_TIMESTAMP})"


def is_etl(rule):
    return len(rule["etl_path"] or "") > 1 and len(rule["etl_path_types"] or "") > 1


def sightings(hits, resources):
    """Yield (kind, asset, hit) for each valid hit. ``resources`` must be in order of precedence."""
    names = {}
    for resource in resources:
        if (
            resource["resource_type"] is not None
            and "reference" not in resource["resource_type"].lower()
        ):
            names.setdefault(resource["origin"], resource["name"] or "")
    for hit in hits:
        types = hit["types"] or []
        external_id = hit["external_id"]
        kind = (
            "dataset"
            if "core.DataSet" in types
            else "element" if "core.DataElement" in types else None
        )
        if hit["element_type"] != "OBJECT" or not kind or external_id is None:
            continue
        if external_id.endswith(("~core.DataSet", "~core.DataElement")):
            continue
        path = "/".join((hit["location"] or "").split("/")[2:])
        if get_path_root(path):
            path = path.replace(
                get_path_root(path), names.get(get_path_root(path), get_path_root(path))
            )
        yield kind, Asset(external_id, path, hit["name"]), hit


def index_resources_by_name(resources):
    return {resource["name"]: resource for resource in reversed(resources)}


def resolve_resource_prefix(name, resources_by_name):
    external_id = resources_by_name.get(name, {}).get("external_id")
    return (
        (f"xxx_{name}_xxx", True)
        if external_id is None
        else (external_id.split("://")[0], False)
    )


class Inference:
    """Evaluate all rules against one catalog, given as (kind, asset) pairs."""

    def __init__(self, rules, assets, resources, raw_tokens=False):
        self.rules = {
            rule["rule_id"]: {
                key: "" if value is None else value for key, value in rule.items()
            }
            for rule in rules
        }
        self.assets = {(kind, asset) for kind, asset, *_ in assets}
        self.resources = index_resources_by_name(resources)
        self.raw_tokens = raw_tokens
        self.under = defaultdict(list)
        for kind, asset in self.assets:
            for i, char in enumerate(asset.path):
                if char == "/":
                    self.under[kind, asset.path[:i]].append(asset)

    def bad_pattern(self, rule_id):
        return next(
            (
                col
                for col in PATTERN_COLUMNS
                if compile_rule_pattern(self.rules[rule_id][col]) is None
            ),
            None,
        )

    def fitting(self, kind, scope, text, **names):
        regex = (
            compile_rule_pattern(render_template(text, **names))
            if self.raw_tokens
            else compile_rule_pattern(text, **names)
        )
        return [
            a
            for a in self.under[kind, scope]
            if regex and a.name is not None and regex.search(a.name)
        ]

    @cached_property
    def sources(self):
        return [
            (rule_id, source)
            for rule_id, rule in self.rules.items()
            if not self.bad_pattern(rule_id)
            for source in self.fitting(
                "dataset", rule["src_resource"], rule["src_dataset"]
            )
        ]

    @cached_property
    def candidates(self):
        pairs = []
        for rule_id, src in self.sources:
            rule = self.rules[rule_id]
            names = {"name": src.name, "s_dataset": src.name}
            for tgt in self.fitting(
                "dataset", rule["tgt_resource"], rule["tgt_dataset"], **names
            ):
                pairs.append(Pair(rule_id, src, tgt, score(src.name, tgt.name), None))
        return pairs

    def passes(self, pair, threshold_column):
        min_score = threshold(self.rules[pair.rule_id][threshold_column]) or 0.0
        return not math.isnan(min_score) and pair.score >= min_score

    @cached_property
    def dataset_pairs(self):
        return [pair for pair in self.candidates if self.passes(pair, "dataset_score")]

    @cached_property
    def element_pairs(self):
        unique_pairs = {}
        for parent in self.dataset_pairs:
            rule = self.rules[parent.rule_id]
            for src in self.fitting("element", parent.src.path, rule["src_element"]):
                names = {
                    "name": src.name,
                    "s_dataset": parent.src.name,
                    "t_dataset": parent.tgt.name,
                    "s_element": src.name,
                }
                for tgt in self.fitting(
                    "element", parent.tgt.path, rule["tgt_element"], **names
                ):
                    pair = Pair(
                        parent.rule_id, src, tgt, score(src.name, tgt.name), parent
                    )
                    if self.passes(pair, "element_score"):
                        unique_pairs[
                            pair.rule_id,
                            parent.src.id,
                            parent.src.name,
                            parent.tgt.id,
                            parent.tgt.name,
                            src,
                            tgt,
                        ] = pair
        return list(unique_pairs.values())

    @property
    def pairs(self):
        return self.dataset_pairs + self.element_pairs

    def _node(self, rule, role, class_name, name, parent, names):
        node_id = re.sub(
            "[^a-zA-Z0-9]", "_", f"{parent.id}_{name}" if parent else name
        ).lower()
        attributes = {}
        for extra in filter(None, rule["extras"] or []):
            template, *rest = (extra["header"] or "").split(":")
            value = render_template(extra["cell"] or "", **names)
            if rest and value and render_template(template, **names) == name:
                attributes[rest[0]] = value
        parent_fields = (parent.id, parent.class_name) if parent else (None, None)
        path = f"{parent.path if parent else rule['etl_resource']}/{name}"
        depth = parent.depth + 1 if parent else 1
        return Node(
            rule["etl_resource"],
            role,
            depth,
            class_name,
            node_id,
            name,
            *parent_fields,
            path,
            attributes,
        )

    def nodes_of(self, pair):
        """Return the ETL nodes for a pair, ending with the pair's own node, or an empty list if it is rejected."""
        rule = self.rules[pair.rule_id]
        names = tokens(pair)
        if pair.parent:
            name = render_template(rule["etl_element_name"], **names)
            parent_nodes = self.nodes_of(pair.parent)[-1:]
            return [
                self._node(rule, "element", rule["etl_element_type"], name, node, names)
                for node in parent_nodes
            ]
        segments = render_template(rule["etl_path"], **names).split("/")
        types = rule["etl_path_types"].split("/")
        if len(types) < len(segments):
            return []
        ancestors = [None]
        for segment, class_name in zip(segments, types):
            ancestors.append(
                self._node(rule, "path", class_name, segment, ancestors[-1], names)
            )
        name = render_template(rule["etl_dataset_name"], **names)
        return [
            *ancestors[1:],
            self._node(
                rule, "dataset", rule["etl_dataset_type"], name, ancestors[-1], names
            ),
        ]

    @cached_property
    def nodes(self):
        return [
            node
            for pair in self.pairs
            if is_etl(self.rules[pair.rule_id])
            for node in self.nodes_of(pair)
        ]

    @cached_property
    def hops(self):
        """All (rule, edge) pairs before deduplication."""
        rule_edges = []
        for pair in self.pairs:
            rule = self.rules[pair.rule_id]
            vertices = [pair.src, pair.tgt]
            if is_etl(rule):
                if not (nodes := self.nodes_of(pair)):
                    continue
                node = nodes[-1]
                external_id = f"{resolve_resource_prefix(node.resource, self.resources)[0]}://{node.id}~{node.class_name}"
                vertices.insert(1, Asset(external_id, node.path, node.name))
            label = ELEMENT_FLOW if pair.parent else DATASET_FLOW
            rule_edges += [
                (rule, (*src, *tgt, label, pair.score))
                for src, tgt in zip(vertices, vertices[1:])
            ]
        return rule_edges

    def edges(self, rule_filter=lambda rule: True):
        return {
            (derive_lineage_name(rule["file_name"]), *edge)
            for rule, edge in self.hops
            if rule_filter(rule)
        }


class Model:
    """Lookup tables built from metamodels and class templates."""

    def __init__(self, models, templates):
        self.supers, self.associations = {}, []
        for model in sorted(models, key=lambda model: model["model_id"]):
            if (package := model["package_name"]) is None:
                continue
            for entry in model["classes"] or []:
                if entry and entry["name"] is not None:
                    self.supers[f"{package}.{entry['name']}"] = set(
                        entry["super_classes"] or []
                    ) - {None}
            for entry in model["associations"] or []:
                if (
                    entry
                    and entry["name"] is not None
                    and "core.ParentChild" in (entry["kinds"] or [])
                ):
                    self.associations.append(
                        (
                            entry["from_class"],
                            entry["to_class"],
                            f"{package}.{entry['name']}",
                        )
                    )
        self.templates = {
            t["class_name"]: t
            for t in sorted(templates, key=lambda t: t["template_id"], reverse=True)
        }

    def names(self, class_name):
        return {class_name} | self.supers.get(class_name, set())

    def label(self, parent_class, child_class):
        parents = self.names(parent_class)
        children = self.names(child_class)
        return next(
            (
                name
                for source, target, name in self.associations
                if source in parents and target in children
            ),
            None,
        )

    def link(self, node):
        if node.parent_id is None:
            return "$resource", node.id, "core.ResourceParentChild"
        return node.parent_id, node.id, self.label(node.parent_class, node.class_name)

    def header(self, class_name):
        return self.templates.get(class_name, {}).get("header") or []

    def records(self, nodes):
        """Return the distinct (resource, archive member, cells) records across all import files."""
        rows = [
            (
                node.resource,
                "links",
                dict(zip(("Source", "Target", "Association"), self.link(node))),
            )
            for node in nodes
        ]
        rows += [
            (
                n.resource,
                n.class_name,
                {"core.name": n.name, "core.externalId": n.id} | n.attributes,
            )
            for n in nodes
        ]
        for resource, class_name in {
            (node.resource, node.class_name) for node in nodes
        }:
            for preset in self.templates.get(class_name, {}).get("preset_rows") or []:
                rows.append(
                    (
                        resource,
                        class_name,
                        dict(zip(self.header(class_name), preset or [])),
                    )
                )

        def normalize_cells(cells):
            return tuple(
                sorted(
                    (k, v)
                    for k, v in cells.items()
                    if v and k is not None and not k.startswith("Unnamed")
                )
            )

        return {
            (resource, f"{table}.csv", normalize_cells(cells))
            for resource, table, cells in rows
        }
