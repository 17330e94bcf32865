"""Column mapping analysis for matched dataset pairs: unmapped elements and one-to-one matching."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.operators.matching import Matches
from lineweave.operators.scopes import get_candidate_members, scope_key_expr
from lineweave.runtime import skew
from lineweave.runtime.checkpoints import checkpoint, checkpoint_columnar, written
from lineweave.runtime.parallel import range_partition_and_group, union_all

DATASET_PAIR_KEYS = ["rule_id", "src_dataset_id", "tgt_dataset_id"]


def find_unmapped_elements(matches: Matches) -> DataFrame:
    """Return the elements on either ``side`` of a dataset pair for which its rule infers no lineage.

    Rules with a blank source element pattern only request dataset-level lineage and are excluded.
    """
    element_rules = matches.rules.where("src_element != ''").select("rule_id")
    pair_sides = matches.datasets.pairs.frame.join(
        element_rules.joinable, "rule_id", "left_semi"
    ).selectExpr(
        "rule_id",
        "src_id AS src_dataset_id",
        "tgt_id AS tgt_dataset_id",
        "workspace AS space",
        "stack(2, 'source', src_path, 'target', tgt_path) AS (side, scope)",
    )
    scopes = matches.datasets.pairs.select(
        "workspace AS space", "stack(2, src_path, tgt_path) AS scope", copies=2
    )
    members = get_candidate_members(matches.elements, scopes).select(
        "scope_key", "asset_space", "id", "path"
    )
    in_scope = skew.tiled_join(
        pair_sides.selectExpr("*", f"{scope_key_expr()} AS scope_key"),
        members,
        ["scope_key"],
    ).where(
        "startswith(concat(asset_space, chr(0), path), concat(space, chr(0), scope, '/'))"
    )
    mapped = matches.element_pairs.selectExpr(
        *DATASET_PAIR_KEYS, "stack(2, 'source', src_id, 'target', tgt_id)", "true"
    )
    combined = checkpoint_columnar(
        in_scope.selectExpr(
            *DATASET_PAIR_KEYS, "side", "id AS element_id", "false AS mapped"
        ).union(mapped)
    )
    return (
        range_partition_and_group(combined, *DATASET_PAIR_KEYS, "side", "element_id")
        .agg(F.expr("any(mapped) AS mapped"))
        .where("NOT mapped")
        .drop("mapped")
    )


def _greedy_match_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_key = None
    used_sources = set()
    used_targets = set()
    for batch in batches:
        mask = []
        for *pair_key, source, target in zip(
            *(
                batch[column].to_pylist()
                for column in (*DATASET_PAIR_KEYS, "src_id", "tgt_id")
            )
        ):
            if pair_key != current_key:
                current_key = pair_key
                used_sources = set()
                used_targets = set()
            mask.append(source not in used_sources and target not in used_targets)
            if mask[-1]:
                used_sources.add(source)
                used_targets.add(target)
        yield batch.filter(pa.array(mask, pa.bool_()))


def match_one_to_one(element_pairs: DataFrame) -> DataFrame:
    """Greedily select matches by descending score, using each source and target at most once per dataset pair.

    Matches that share no endpoint with another need no conflict resolution and stay in the JVM. Dataset
    pairs with too many matches for one task are processed iteratively, highest scores first: each
    iteration's selections are final, and remaining matches that share an endpoint with them are dropped.
    """
    sort_order = [F.desc("match_score"), "src_id", "tgt_id"]

    def resolve_conflicts(df: DataFrame) -> DataFrame:
        usage_count_expr = " + ".join(
            f"count(*) OVER (PARTITION BY {', '.join(DATASET_PAIR_KEYS)}, {id_column})"
            for id_column in ("src_id", "tgt_id")
        )
        flagged = checkpoint(
            df.repartition(*DATASET_PAIR_KEYS).selectExpr(
                "*", f"{usage_count_expr} > 2 AS contested"
            )
        )
        conflicting, conflict_free = (
            flagged.where(condition).drop("contested")
            for condition in ("contested", "NOT contested")
        )
        ordered = conflicting.repartition(*DATASET_PAIR_KEYS).sortWithinPartitions(
            F.xxhash64(*DATASET_PAIR_KEYS), *DATASET_PAIR_KEYS, *sort_order
        )
        return ordered.mapInArrow(_greedy_match_batches, df.schema).union(conflict_free)

    pending = checkpoint(
        element_pairs.select(*DATASET_PAIR_KEYS, "src_id", "tgt_id", "match_score")
    )
    selected = []
    while skew.get_max_group_size(pending, DATASET_PAIR_KEYS) > skew.GROUP_ROWS:
        top_matches = skew.top_n_per_group(
            pending, DATASET_PAIR_KEYS, sort_order, skew.GROUP_ROWS, "place"
        ).drop("place")
        selected.append(written(resolve_conflicts(top_matches)))
        for id_column in ("src_id", "tgt_id"):
            pending = pending.join(
                selected[-1], [*DATASET_PAIR_KEYS, id_column], "left_anti"
            )
        pending = written(pending.select(*selected[-1].columns))
    return union_all([*selected, resolve_conflicts(pending)])
