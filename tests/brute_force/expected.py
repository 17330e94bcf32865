"""Expected rows for every query with a single exact result. Each query has a method of the same name."""

import re
from collections import Counter
from datetime import datetime, timezone
from fractions import Fraction
from functools import cache, cached_property
from itertools import pairwise, permutations, product
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from lineweave.queries.graph import PERSONAL_DATA_PATTERNS
from tests.brute_force import bundles, files, graphs
from tests.brute_force.inference import (
    DATASET_FLOW,
    ELEMENT_FLOW,
    RUN_TIMESTAMP,
    Asset,
    Inference,
    Model,
    index_resources_by_name,
    group_by,
    get_path_root,
    is_etl,
    derive_lineage_name,
    compile_rule_pattern,
    resolve_resource_prefix,
    render_template,
    score,
    sightings,
    threshold,
    tokens,
)

RUN_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)
SCAN_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)
DEFAULT_SCAN_TIME = datetime(1900, 1, 1, tzinfo=timezone.utc)
ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)
LINK_KEY = itemgetter("src_id", "tgt_id", "association")


def is_before_cutoff(hit):
    return (hit["scanned_time"] or DEFAULT_SCAN_TIME) < SCAN_CUTOFF


def rank_hits_by_recency(hits):
    return enumerate(
        sorted(
            hits,
            key=lambda hit: (
                RUN_TIME - (hit["scanned_time"] or DEFAULT_SCAN_TIME),
                hit["hit_id"],
            ),
        )[:10_000],
        1,
    )


def precedence_key(file):
    return file["modified_at"], file["file_name"].endswith(".xlsx"), -file["file_id"]


def pair_key(pair):
    dataset_pair = pair.parent or pair
    return pair.rule_id, dataset_pair.src.id, dataset_pair.tgt.id


def rank_targets(pairs):
    for key, group in group_by(pairs, lambda pair: (pair.rule_id, pair.src.id)).items():
        max_scores = {
            target: max(scores)
            for target, scores in group_by(
                group, lambda p: p.tgt.id, lambda p: p.score
            ).items()
        }
        yield key, sorted(max_scores.items(), key=lambda entry: (-entry[1], entry[0]))


class Inputs:
    """Input tables loaded from one folder, plus derived data shared across queries."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )
        self.rules = self.table("lineage_rules")
        self.resources = sorted(self.table("resource_hits"), key=itemgetter("hit_id"))
        self.hits = list(
            {hit["hit_id"]: hit for hit in self.table("asset_hits")}.values()
        )
        self.objects = [hit for hit in self.hits if hit["element_type"] == "OBJECT"]
        self.links = [
            link for link in self.table("catalog_links") if None not in LINK_KEY(link)
        ]
        self.model = Model(self.table("metamodels"), self.table("class_templates"))

    @cached_property
    def run(self):
        return Inference(
            self.rules, sightings(self.hits, self.resources), self.resources
        )

    @cached_property
    def raw_run(self):
        return Inference(self.rules, self.run.assets, self.resources, raw_tokens=True)

    @cached_property
    def exports(self):
        export_files = [
            file
            for file in self.table("export_files")
            if file["file_name"].endswith((".xlsx", ".zip"))
        ]
        return [(file, *files.parse_export(file)) for file in export_files]

    @cached_property
    def file_rules(self):
        return [
            row
            for file in self.table("rule_files")
            for row in files.parse_rule_rows(file)
        ]

    @cached_property
    def extract_hits(self):
        return [
            hit
            for file in sorted(self.table("extract_files"), key=itemgetter("file_id"))
            for hit in files.parse_search_hits(file)
        ]

    def assets(self, kind):
        return [asset for asset_kind, asset in self.run.assets if asset_kind == kind]

    def flows(self, association, loops=False):
        return {
            LINK_KEY(link)[:2]
            for link in self.links
            if link["association"] == association
            and (loops or link["src_id"] != link["tgt_id"])
        }

    def inferred_links(self):
        return {(edge[0], edge[1], edge[4], edge[7]) for edge in self.run.edges()}


class FileResults(Inputs):
    def rule_files_read(self):
        return map(
            itemgetter(
                "file_id", "row_no", "workspace", "file_name", *files.RULE_HEADERS
            ),
            self.file_rules,
        )

    def rule_attributes_unpivot(self):
        return [
            (
                *rule["rule_id"],
                extra["at"],
                *extra["header"].split(":")[:2],
                extra["cell"],
            )
            for rule in self.file_rules
            for extra in rule["extras"]
        ]

    def _hit(self, hit):
        return *itemgetter(
            "name", "external_id", "location", "origin", "resource_type"
        )(hit), files.join_non_null(hit["types"])

    def search_extracts_read(self):
        get_provenance = itemgetter(
            "file_id", "page_no", "hit_no", "workspace", "file_name"
        )
        return [(*get_provenance(hit), *self._hit(hit)) for hit in self.extract_hits]

    def search_extracts_append(self):
        extracts = group_by(
            self.extract_hits, itemgetter("workspace", "file_name"), self._hit
        )
        return [
            (*key, position, *hit)
            for key, hits in extracts.items()
            for position, hit in enumerate(hits, 1)
        ]

    def truncated_search_pages(self):
        for file in self.table("extract_files"):
            for page_no, page in files.parse_pages(file):
                total = files.get_nested_field(page, "hits", "totalHits")
                hits = files.get_nested_field(page, "hits", "hits")
                if hits is None:
                    yield file["file_id"], page_no, file[
                        "workspace"
                    ], "failed", total, None
                elif (total or 0) > len(hits):
                    yield file["file_id"], page_no, file[
                        "workspace"
                    ], "truncated", total, len(hits)

    def _sheet_rows(self, extension):
        return [
            (file["file_id"], *row)
            for file, _, rows in self.exports
            if file["file_name"].endswith(extension)
            for row in rows
        ]

    def workbooks_read(self):
        return [(row[0], *row[2:4], *row[5:]) for row in self._sheet_rows(".xlsx")]

    def workbook_archives_read(self):
        return self._sheet_rows(".zip")

    def _row_counts(self, status, rows):
        return [
            sum(row[1] == kind for row in rows) if status == "ok" else None
            for kind in files.SHEETS.values()
        ]

    def export_conformance(self):
        return [
            (
                file["file_id"],
                file["workspace"],
                status,
                *self._row_counts(status, rows),
            )
            for file, status, rows in self.exports
        ]

    def _newest(self, exports):
        by_workspace = group_by(exports, lambda export: export[0]["workspace"])
        return [
            (
                workspace,
                len(group),
                *max(group, key=lambda export: precedence_key(export[0])),
            )
            for workspace, group in by_workspace.items()
        ]

    def latest_export(self):
        get_metadata = itemgetter("file_id", "file_name", "modified_at")
        return [
            (workspace, *get_metadata(file), count)
            for workspace, count, file, *_ in self._newest(self.exports)
        ]

    def stream_export_landing(self):
        latest_exports = self._newest(
            export for export in self.exports if export[1] == "ok"
        )
        return [
            (workspace, file["file_id"], file["modified_at"], *self._row_counts(*rest))
            for workspace, _, file, *rest in latest_exports
        ]

    def metamodel_files_read(self):
        return files.parse_model_definitions(self.table("model_files"))

    def class_templates_read(self):
        return files.parse_template_cells(self.table("model_files"))

    def links_csv_append(self):
        return [LINK_KEY(link) for link in self.links if all(LINK_KEY(link))]

    def _workspace_edges(self, workspace, assets, resources):
        run = Inference(
            [rule for rule in self.file_rules if rule["workspace"] == workspace],
            assets,
            resources,
        )
        return {(workspace, rule["file_id"], *edge) for rule, edge in run.hops}

    def workbook_lineage_job(self, exports=None):
        for workspace, _, _, status, rows in self._newest(
            self.exports if exports is None else exports
        ):
            cells = [
                (row[1], *row[4:7])
                for row in sorted(rows, key=itemgetter(0, 2))
                if status == "ok"
            ]
            assets = [
                (kind, Asset(ref_id, path, name))
                for kind, name, ref_id, path in cells
                if ref_id and path
            ]
            resources = [
                {"name": name, "external_id": ref_id}
                for kind, name, ref_id, _ in cells
                if kind == "resource"
            ]
            yield from self._workspace_edges(workspace, assets, resources)

    def custom_layout_lineage_job(self):
        layouts = {
            "default": {},
            "capital": {"sheet": ("Technical Data element", "Technical Data Element")},
            "spaced": {"dataset": ("HierarchicalPath", "Hierarchical Path")},
            "short": {"element": ("Parent: Technical Data Set", "Parent")},
        }
        for name, layout in layouts.items():
            parsed_exports = (
                (file, *files.parse_export(file, **layout)) for file, *_ in self.exports
            )
            valid_exports = [export for export in parsed_exports if export[1] == "ok"]
            latest_file_ids = {
                workspace: file["file_id"]
                for workspace, _, file, *_ in self._newest(valid_exports)
            }
            yield from (
                (name, workspace, latest_file_ids[workspace], *edge)
                for workspace, *edge in self.workbook_lineage_job(valid_exports)
            )

    def bundles_read(self):
        return bundles.read(self.table("bundle_files"))

    def bundle_diff_job(self):
        return bundles.diff_latest_bundles(self.table("bundle_files"))

    def bundle_import_job(self):
        return bundles.extract_imported_nodes(self.table("bundle_files"))

    def extract_lineage_job(self):
        hits = group_by(self.extract_hits, itemgetter("workspace", "file_name"))
        for workspace in {workspace for workspace, _ in hits}:
            resources = hits[workspace, "resources.json"]
            yield from self._workspace_edges(
                workspace,
                sightings(hits[workspace, "assets.json"], resources),
                resources,
            )


class RuleResults(Inputs):
    def rule_checks(self):
        for rule_id, rule in self.run.rules.items():
            thresholds = [
                threshold(rule[column]) for column in ("dataset_score", "element_score")
            ]
            invalid_pattern = self.run.bad_pattern(rule_id)
            yield rule_id, *(
                value or 0.0 for value in thresholds
            ), None in thresholds, invalid_pattern, invalid_pattern is None

    def lineage_names(self):
        return [
            (name, derive_lineage_name(name), count)
            for name, count in Counter(r["file_name"] for r in self.rules).items()
        ]

    def referenced_resources(self):
        sources, targets = (
            Counter(get_path_root(rule[column]) for rule in self.rules)
            for column in ("src_resource", "tgt_resource")
        )
        origins = group_by(self.resources, itemgetter("name"), itemgetter("origin"))
        return [
            (name, sources[name], targets[name], len(set(origins[name]) - {None}))
            for name in sources | targets
        ]

    def dataset_pairs(self):
        return [
            (pair.rule_id, *pair.src, *pair.tgt, pair.score)
            for pair in self.run.dataset_pairs
        ]

    def dataset_pairs_raw_tokens(self):
        return [
            (pair.rule_id, *pair.src, *pair.tgt, pair.score)
            for pair in self.raw_run.dataset_pairs
        ]

    def element_pairs(self, run=None):
        for rule_id, src, tgt, match_score, parent in (run or self.run).element_pairs:
            yield rule_id, parent.src.id, parent.src.name, parent.tgt.id, parent.tgt.name, *src, *tgt, match_score

    def element_pairs_raw_tokens(self):
        return self.element_pairs(self.raw_run)

    def rule_accuracy(self):
        reviews = sorted(
            self.table("match_reviews"),
            key=lambda row: (row["reviewed_at"] or DEFAULT_SCAN_TIME, row["review_id"]),
        )
        review_rows = map(
            itemgetter("association", "src_path", "tgt_path", "accepted"), reviews
        )
        decisions = {row[:3]: row[3] for row in review_rows if None not in row}
        accepted = group_by(
            (match for match in decisions if decisions[match]),
            lambda match: (match[0], get_path_root(match[1])),
        )
        inferred_pairs = group_by(
            self.run.pairs,
            lambda pair: (pair.rule_id, ELEMENT_FLOW if pair.parent else DATASET_FLOW),
        )
        for (rule_id, rule), association in product(
            self.run.rules.items(), (DATASET_FLOW, ELEMENT_FLOW)
        ):
            if self.run.bad_pattern(rule_id):
                continue
            predicted = {
                (association, pair.src.path, pair.tgt.path)
                for pair in inferred_pairs[rule_id, association]
            }
            counts, scopes = Counter(map(decisions.get, predicted)), (
                f"{rule['src_resource']}/",
                f"{rule['tgt_resource']}/",
            )
            expected = {
                match
                for match in accepted[association, get_path_root(scopes[0])]
                if all(map(str.startswith, match[1:], scopes))
            }
            totals = counts[True] + counts[False], counts[True] + len(
                expected - predicted
            )
            precision_recall = (
                counts[True] / total if total else None for total in totals
            )
            yield rule_id, association, counts[True], counts[False], counts[None], len(
                expected - predicted
            ), *precision_recall

    def empty_rule_scopes(self):
        def normalize_scope(scope):
            return "".join(filter(str.isalnum, scope)).lower()

        dataset_counts = {
            scope: len(assets)
            for (kind, scope), assets in self.run.under.items()
            if kind == "dataset" and assets
        }
        suggestions = group_by(
            sorted(dataset_counts, key=lambda scope: (-dataset_counts[scope], scope)),
            normalize_scope,
        )
        rule_counts = Counter(
            s
            for rule in self.run.rules.values()
            for s in {rule["src_resource"], rule["tgt_resource"]}
        )
        for scope in rule_counts.keys() - dataset_counts.keys():
            nearest_ancestor = max(
                (other for other in dataset_counts if scope.startswith(f"{other}/")),
                key=len,
                default=None,
            )
            yield scope, rule_counts[scope], next(
                iter(suggestions[normalize_scope(scope)]), None
            ), nearest_ancestor

    def rule_match_funnel(self):
        run = self.run
        stage_names = ("sources", "candidates", "dataset_score", "elements")
        stages = [
            Counter(map(itemgetter(0), rows))
            for rows in (
                run.sources,
                run.candidates,
                run.dataset_pairs,
                run.element_pairs,
            )
        ]
        for rule_id in run.rules:
            counts = [stage[rule_id] for stage in stages]
            first_empty_stage = stage_names[counts.index(0)] if 0 in counts else None
            yield rule_id, *counts, (
                "invalid" if run.bad_pattern(rule_id) else first_empty_stage
            )

    def threshold_sweep(self):
        for rule_id, pairs in group_by(self.run.candidates, itemgetter(0)).items():
            for percent in range(0, 101, 10):
                passing = [pair for pair in pairs if pair.score >= percent / 100]
                targets = group_by(
                    passing, lambda pair: pair.src.id, lambda pair: pair.tgt.id
                )
                yield rule_id, percent, len(passing), len(targets), sum(
                    len(set(ids)) > 1 for ids in targets.values()
                )

    def ambiguous_matches(self):
        return [
            (*key, len(ranked), *ranked[0], ranked[1][1])
            for key, ranked in rank_targets(self.run.dataset_pairs)
            if ranked[1:]
        ]

    def near_miss_targets(self):
        matched = {(pair.rule_id, pair.src.id) for pair in self.run.dataset_pairs}
        for key, ranked in rank_targets(self.run.candidates):
            yield from (
                (*key, rank, *target)
                for rank, target in enumerate(ranked[:3], 1)
                if key not in matched
            )

    def unmapped_elements(self):
        all_elements, mapped = set(), set()
        for pair in self.run.pairs:
            for side, asset in (("source", pair.src), ("target", pair.tgt)):
                if pair.parent:
                    mapped.add((*pair_key(pair), side, asset.id))
                elif self.run.rules[pair.rule_id]["src_element"]:
                    all_elements.update(
                        (*pair_key(pair), side, element.id)
                        for element in self.run.under["element", asset.path]
                    )
        return all_elements - mapped

    def redundant_rules(self):
        matches = {(pair.rule_id, pair.src.id, pair.tgt.id) for pair in self.run.pairs}
        totals = Counter(map(itemgetter(0), matches))
        rules_per_link = group_by(matches, itemgetter(1, 2), itemgetter(0)).values()
        overlaps = Counter(
            rule_pair
            for rules in rules_per_link
            for rule_pair in permutations(rules, 2)
        )
        return [
            (*rule_pair, totals[rule_pair[0]], count, totals[rule_pair[0]] == count)
            for rule_pair, count in overlaps.items()
        ]

    def one_to_one_element_mapping(self):
        for key, pairs in group_by(
            self.run.element_pairs, pair_key, lambda p: (-p.score, p.src.id, p.tgt.id)
        ).items():
            mapping = {}
            for negated_score, source, target in sorted(pairs):
                if source not in mapping and target not in mapping.values():
                    mapping[source] = target
                    yield *key, source, target, -negated_score

    def lineage_coverage(self):
        links = [link for link in self.inferred_links() if link[1] != link[2]]
        src_ids, tgt_ids = ({link[index] for link in links} for index in (1, 2))
        assets = [
            (get_path_root(asset.path), kind, asset.id)
            for kind, asset in self.run.assets
        ]
        for key, ids in group_by(assets, itemgetter(0, 1), itemgetter(2)).items():
            ids = set(ids)
            num_linked = len(ids & tgt_ids | ids & src_ids)
            yield *key, len(ids), len(ids & tgt_ids), len(ids & src_ids), len(
                ids
            ) - num_linked, num_linked / len(ids)

    def resource_flow_summary(self):
        for key, edges in group_by(
            self.run.edges(),
            lambda edge: (get_path_root(edge[2]), get_path_root(edge[5]), edge[7]),
        ).items():
            links = group_by(edges, itemgetter(1, 4), itemgetter(8))
            scores = list(map(max, links.values()))
            yield *key, len(links), *(len(set(ids)) for ids in zip(*links)), min(
                scores
            ), sum(scores) / len(scores)

    def lineage_change_set(self):
        inferred = self.inferred_links()
        names = {link[0] for link in inferred}
        stored = {
            (link["resource_name"], *LINK_KEY(link))
            for link in self.links
            if link["resource_name"] in names
        }
        changes = {
            "added": inferred - stored,
            "removed": stored - inferred,
            "kept": inferred & stored,
        }
        return [(*link, change) for change, links in changes.items() for link in links]

    def stream_rule_lineage(self):
        links = group_by(
            self.run.hops,
            lambda hop: (
                derive_lineage_name(hop[0]["file_name"]),
                *itemgetter(0, 3, 6)(hop[1]),
            ),
        )
        return [
            (*key, max(e[7] for _, e in hops), min(rule["rule_id"] for rule, _ in hops))
            for key, hops in links.items()
        ]


class EtlResults(Inputs):
    def etl_reference_prefixes(self):
        return [
            (name, *resolve_resource_prefix(name, self.run.resources))
            for name in {rule["etl_resource"] or "" for rule in self.rules}
        ]

    def etl_path_nodes(self):
        return {
            (node.resource, *node[2:8])
            for node in self.run.nodes
            if node.role == "path"
        }

    def etl_nodes(self):
        return {(node.resource, node.role, *node[3:8]) for node in self.run.nodes}

    def etl_two_hop_edges(self):
        return self.run.edges(is_etl)

    def _etl_pairs(self):
        pairs = ((pair, self.run.rules[pair.rule_id]) for pair in self.run.pairs)
        return [
            (pair, rule, self.run.nodes_of(pair))
            for pair, rule in pairs
            if is_etl(rule)
        ]

    def etl_false_flows(self):
        hops = [
            (rule["rule_id"], *edge) for rule, edge in self.run.hops if is_etl(rule)
        ]
        paths_by_node = group_by(
            zip(hops[::2], hops[1::2]),
            lambda hop_pair: (hop_pair[0][4], hop_pair[0][7]),
        )
        for node, paths in paths_by_node.items():
            flows = {(in_edge[1], out_edge[4]) for in_edge, out_edge in paths}
            num_sources, num_targets = (len(set(ids)) for ids in zip(*flows))
            if num_false_flows := num_sources * num_targets - len(flows):
                yield *node, num_sources, num_targets, len(flows), num_false_flows, min(
                    in_edge[0] for in_edge, _ in paths
                )

    def rejected_etl_pairs(self):
        return {
            (
                pair.rule_id,
                pair.src.id,
                pair.tgt.id,
                render_template(rule["etl_path"], **tokens(pair)),
                rule["etl_path_types"],
            )
            for pair, rule, nodes in self._etl_pairs()
            if not nodes and not pair.parent
        }

    def idle_attribute_rules(self):
        defined, used = set(), set()
        for pair, rule, nodes in self._etl_pairs():
            for extra, node in product(filter(None, rule["extras"] or []), nodes):
                if ":" in (extra["header"] or "") and extra["cell"]:
                    defined.add(
                        column := (pair.rule_id, *extra["header"].split(":")[:2])
                    )
                    if render_template(column[1], **tokens(pair)) == node.name:
                        used.add(column)
        return defined - used

    def class_hierarchy(self):
        return [
            (class_name, name)
            for class_name in self.model.supers
            for name in self.model.names(class_name)
        ]

    def containment_associations(self):
        class_paths = (
            [
                *rule["etl_path_types"].split("/"),
                rule["etl_dataset_type"],
                rule["etl_element_type"],
            ]
            for rule in filter(is_etl, self.run.rules.values())
        )
        return {
            (*class_pair, self.model.label(*class_pair))
            for path in class_paths
            for class_pair in pairwise(path)
        }

    def etl_containment_links(self):
        return {(node.resource, *self.model.link(node)) for node in self.run.nodes}

    def etl_node_attributes(self):
        return {
            (node.resource, *node[3:6], *attribute)
            for node in self.run.nodes
            for attribute in node.attributes.items()
        }

    def etl_template_attributes(self):
        return [
            r
            for r in self.etl_node_attributes()
            if r[4] in ("core.name", "core.externalId", *self.model.header(r[1]))
        ]

    def etl_id_collisions(self):
        for key, nodes in group_by(
            self.run.nodes, lambda node: (node.resource, node.id)
        ).items():
            variants = {(node.class_name, node.name, node.parent_id) for node in nodes}
            classes, names, _ = map(set, zip(*variants))
            if len(variants) > 1:
                yield *key, len(variants), len(names), len(classes), min(names), max(
                    names
                )

    def etl_model_conformance(self):
        for (resource, name), nodes in group_by(
            self.run.nodes, lambda node: (node.resource, node.class_name)
        ).items():
            num_unassociated = len(
                {node.id for node in nodes if self.model.link(node)[2] is None}
            )
            is_declared = name in self.model.supers
            count = len({node.id for node in nodes})
            yield resource, name, count, is_declared, name in self.model.templates, num_unassociated, is_declared and not num_unassociated


class JobResults(Inputs):
    def catalog_lineage_job(self):
        return self.run.edges()

    def lineage_review_report(self):
        return [
            (rule["rule_id"], f"{edge[1]} -> {edge[4]} ({edge[7]!r})")
            for rule, edge in self.run.hops
        ]

    def direct_lineage_job(self):
        return self.run.edges(lambda rule: not is_etl(rule))

    stream_asset_lineage = direct_lineage_job

    def incremental_lineage_refresh(self):
        previous_assets = sightings(filter(is_before_cutoff, self.hits), self.resources)
        previous_edges = Inference(
            [rule for rule in self.rules if not is_etl(rule)],
            previous_assets,
            self.resources,
        ).edges()
        return [
            (*edge, edge not in previous_edges) for edge in self.direct_lineage_job()
        ]

    def etl_resource_job(self):
        return [
            (*table, "|".join(map("=".join, cells)))
            for *table, cells in self.model.records(self.run.nodes)
        ]

    def _extract(self):
        names = {
            get_path_root(rule[column])
            for rule in self.rules
            for column in ("src_resource", "tgt_resource")
        }
        origins = {
            resource["origin"]
            for resource in self.resources
            if resource["name"] in names
        } - {None}
        return [
            hit
            for hit in self.table("asset_hits")
            if hit["origin"] in origins and hit["element_type"] == "OBJECT"
        ]

    def catalog_extract_job(self):
        return map(
            itemgetter("origin", "external_id", "name", "location", "class_type"),
            self._extract(),
        )

    def etl_resource_bootstrap(self):
        rule_counts = Counter(
            get_path_root(rule["etl_resource"])
            for rule in self.rules
            if len(rule["etl_resource"] or "") > 1
        )
        return [
            (name, count)
            for name, count in rule_counts.items()
            if name not in index_resources_by_name(self.resources)
        ]

    def _bundles(self, run):
        """Yield (kind, name, stage, member count, record count, action, origin) for each bundle."""
        tables = group_by(self.model.records(run.nodes), itemgetter(0), itemgetter(1))
        bundles = [
            ("etl", name, 1, len(set(members)), len(members))
            for name, members in tables.items()
        ]
        bundles += [
            ("lineage", name, 2, 1, count)
            for name, count in Counter(edge[0] for edge in run.edges()).items()
        ]
        for bundle in bundles:
            origin = run.resources.get(bundle[1], {}).get("origin") or ""
            yield *bundle, *(
                ("update", origin) if len(origin) > 1 else ("create", None)
            )

    def bundle_export_job(self):
        for kind, name, *counts, _, _ in self._bundles(self.run):
            yield kind, name, re.sub(
                r'[<>:"/\\|?*\x00-\x1f]', "_", name
            ) + f"_{RUN_TIMESTAMP}.zip", *counts

    def bundle_verification_job(self):
        records = [
            (name, member, dict(cells))
            for name, member, cells in self.model.records(self.run.nodes)
        ]
        links = [
            ("lineage", "Lineage", *edge[::3])
            for edge in {edge for _, edge in self.run.hops}
        ]
        statuses = {
            ("lineage", "Lineage", asset.id): {"asset"} for _, asset in self.run.assets
        }
        for name, member, cells in records:
            statuses.setdefault(("etl", name, "$resource"), set()).add("root")
            if member == "links.csv":
                links.append(
                    ("etl", name, *map(cells.get, ("Source", "Target", "Association")))
                )
            elif external_id := cells.get("core.externalId"):
                prefix, is_placeholder = resolve_resource_prefix(
                    name, self.run.resources
                )
                statuses.setdefault(("etl", name, external_id), set()).add("node")
                qualified_key = (
                    "lineage",
                    "Lineage",
                    f"{prefix}://{external_id}~{member.removesuffix('.csv')}",
                )
                statuses.setdefault(qualified_key, set()).add(
                    "unregistered" if is_placeholder else "node"
                )

        def resolve_status(*endpoint_key):
            return min(
                statuses.get(endpoint_key, ["unknown"]),
                key=["root", "asset", "node", "unregistered", "unknown"].index,
            )

        for (kind, name, *cells), count in Counter(links).items():
            cells = [cell or None for cell in cells]
            yield kind, name, *cells, count, *(
                resolve_status(kind, name, endpoint) for endpoint in cells[:2]
            )

    def indexed_lineage_job(self):
        return self.direct_lineage_job()

    def discovered_links(self):
        """Return dataset links and element links, grouped by (target folder, source folder)."""
        resources = {get_path_root(dataset.path) for dataset in self.assets("dataset")}
        datasets = [
            dataset
            for resource in resources
            for dataset in self.run.fitting("dataset", resource, ".*")
        ]
        targets = {
            dataset
            for dataset in datasets
            if dataset.path.startswith("Central Warehouse/")
        }
        groups = {}
        for source, target in product(set(datasets) - targets, targets):
            if score(source.name, target.name) >= 0.7:
                folders = tuple(
                    dataset.path.rpartition("/")[0] for dataset in (target, source)
                )
                links = groups.setdefault(folders, (set(), set()))
                element_pairs = product(
                    *(
                        self.run.fitting("element", dataset.path, ".*")
                        for dataset in (source, target)
                    )
                )
                links[0].add((source.id, target.id))
                links[1].update(
                    (src.id, tgt.id)
                    for src, tgt in element_pairs
                    if score(src.name, tgt.name) >= 0.8
                )
        return groups

    def lineage_discovery_job(self):
        rows = [
            (
                *scopes,
                *map(len, links),
                *(len({target for _, target in link_set}) for link_set in links),
            )
            for scopes, links in self.discovered_links().items()
        ]
        for scope, sources in group_by(rows, itemgetter(0)).items():
            for rank, row in enumerate(
                sorted(sources, key=lambda row: (-row[5], -row[4], row[1]))[:3], 1
            ):
                yield scope, rank, *row[1:]

    def resource_upsert_plan(self):
        return map(itemgetter(0, 1, 5, 6), self._bundles(self.run))

    def catalog_sync_job(self):
        new_origins = {
            name: f"added-{index}"
            for index, (name, _) in enumerate(self.etl_resource_bootstrap())
        }
        resources = self.resources + [
            {
                "name": name,
                "origin": origin,
                "external_id": f"{origin}://{origin}~core.Resource",
                "resource_type": None,
            }
            for name, origin in new_origins.items()
        ]
        run = Inference(self.rules, sightings(self._extract(), resources), resources)
        return [
            (*itemgetter(0, 1, 2, 4, 5)(bundle), bundle[1] in new_origins)
            for bundle in self._bundles(run)
        ]

    def lineage_publish_job(self):
        inferred = self.inferred_links()
        names = {link[0] for link in inferred}
        stored = group_by(
            self.links,
            lambda link: (link["resource_name"], *LINK_KEY(link)),
            itemgetter("loaded_at"),
        )
        retained_links = [
            (*link, max(filter(None, times), default=None))
            for link, times in stored.items()
            if link[0] not in names
        ]
        return retained_links + [(*link, RUN_TIME) for link in inferred]


class GraphResults(Inputs):
    def personal_data_trace(self):
        def find_nearest_seeds(seeds, flows):
            adjacency, visited = group_by(flows, itemgetter(0), itemgetter(1)), {}
            frontier = [(seed, (0, seed)) for seed in seeds]
            while new_nodes := {
                node: min(traces)
                for node, traces in group_by(frontier, *map(itemgetter, (0, 1))).items()
            }:
                visited |= new_nodes
                successors = (
                    (target, (hops + 1, seed))
                    for node, (hops, seed) in new_nodes.items()
                    for target in adjacency[node]
                )
                frontier = [entry for entry in successors if entry[0] not in visited]
            return visited

        stored = self.flows(ELEMENT_FLOW)
        flows = stored | {(pair.src.id, pair.tgt.id) for pair in self.run.element_pairs}
        for label, pattern in PERSONAL_DATA_PATTERNS.items():
            seeds = {
                asset.id
                for asset in self.assets("element")
                if asset.name and compile_rule_pattern(pattern).search(asset.name)
            }
            already_reachable = find_nearest_seeds(seeds, stored)
            for node, trace in find_nearest_seeds(seeds, flows).items():
                yield label, node, *trace, node not in already_reachable

    def downstream_impact(self):
        return graphs.impact(self.flows(DATASET_FLOW))

    def element_root_sources(self):
        return graphs.root_sources(self.flows(ELEMENT_FLOW))

    def lineage_components(self):
        return graphs.components(self.flows(DATASET_FLOW))

    def lineage_cycles(self):
        return [
            (association, *row)
            for association in (DATASET_FLOW, ELEMENT_FLOW)
            for row in graphs.cycles(self.flows(association, loops=True))
        ]

    def lineage_load_levels(self):
        return graphs.load_levels(self.flows(DATASET_FLOW))

    def dataset_criticality(self):
        return graphs.criticality(self.flows(DATASET_FLOW))

    def strongest_lineage_paths(self):
        scores = group_by(
            self.run.dataset_pairs,
            lambda pair: (pair.src.id, pair.tgt.id),
            lambda pair: pair.score,
        )
        return graphs.strongest_paths(
            {edge: max(values) for edge, values in scores.items() if edge[0] != edge[1]}
        )


class LearningResults(Inputs):
    def name_similarity(self):
        return [
            (row["review_id"], score(row["src_name"], row["tgt_name"]))
            for row in self.table("match_reviews")
        ]

    def _verdicts(self):
        return [
            row
            for row in self.table("match_reviews")
            if None not in itemgetter("src_name", "tgt_name", "accepted")(row)
        ]

    def threshold_calibration(self):
        for association, rows in group_by(
            self._verdicts(), itemgetter("association")
        ).items():
            candidates = []
            for percent in range(101):
                confusion_matrix = Counter(
                    (
                        row["accepted"],
                        score(row["src_name"], row["tgt_name"]) >= percent / 100,
                    )
                    for row in rows
                )
                tp = confusion_matrix[True, True]
                fp = confusion_matrix[False, True]
                fn = confusion_matrix[True, False]
                if tp + fn:
                    candidates.append(
                        (Fraction(2 * tp, 2 * tp + fp + fn), percent, tp, fp, fn)
                    )
            if candidates:
                yield association, *max(candidates)[1:], float(max(candidates)[0])

    def abbreviation_learning(self):
        def tokenize(name):
            return [
                word.lower()
                for word in re.findall(
                    "[A-Za-z0-9]+", re.sub("(?<=[a-z0-9])(?=[A-Z])", " ", name)
                )
            ]

        names = [
            (tokenize(row["src_name"]), tokenize(row["tgt_name"]))
            for row in self._verdicts()
            if row["accepted"]
        ]
        token_pairs = [
            pair
            for source, target in names
            if len(source) == len(target)
            for pair in zip(source, target)
        ]
        totals = Counter(source for source, _ in token_pairs)
        return [
            (*pair, count, count / totals[pair[0]])
            for pair, count in Counter(token_pairs).items()
            if pair[0] != pair[1]
        ]

    def naming_convention_mining(self):
        valid_datasets = (
            asset
            for asset in self.assets("dataset")
            if asset.name and "/" in asset.path
        )
        names_by_id = group_by(
            valid_datasets,
            lambda asset: asset.id,
            lambda a: (
                a.path.rpartition("/")[0],
                a.name.translate(ASCII_LOWERCASE_MAP),
            ),
        )
        examples = [
            (
                src_scope,
                tgt_scope,
                target.replace(source, "{name}", 1) if source in target else None,
            )
            for src_id, tgt_id in self.flows(DATASET_FLOW)
            for src_scope, source in names_by_id[src_id]
            for tgt_scope, target in names_by_id[tgt_id]
        ]
        totals = Counter(example[:2] for example in examples)
        return [
            (*example, count, count / totals[example[:2]])
            for example, count in Counter(examples).items()
            if example[2] is not None
        ]
