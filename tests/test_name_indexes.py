"""Tests for matching access paths: prefix keys, the subsequence filter, shared layouts, skew and the saved index.

All names and catalogs are synthetic.
"""

import json
import random
from difflib import SequenceMatcher
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lineweave import cli
from lineweave.functions.similarity import (
    passes_subsequence_filter,
    profile_exprs,
    score_upper_bound,
)
from lineweave.operators.matching import match, match_indexed
from lineweave.operators.prefix_index import (
    PrefixKeyGenerator,
    PrefixIndex,
    compute_key_depth,
    compute_suffix_profiles,
)
from lineweave.operators.saved_index import NameIndex, save_name_index
from lineweave.queries.inputs import Inputs
from lineweave.runtime.store import Store
from tests import tiny_catalog
from tests.brute_force.inference import score
from tests.builders import (
    RUN_TIME,
    make_dataset,
    make_element,
    frame,
    make_rule,
    write_tables,
)
from tests.comparing import assert_rows, rows

WORDS = """account address batch budget carrier claim contract customer daily device employee event fact forecast
    invoice item journal ledger line map member order payment policy price product quota region shift stock supplier
    ticket vendor voucher warranty zone""".split()
EDGE_CASE_NAMES = [
    "",
    "a",
    "ab",
    "ba",
    "aaaaaaaa",
    "aaaaaaab",
    "🙂 x",
    "🙂🙂 x",
    "größe",
    "grösse",
    "\x00\x00a",
]
EDGE_CASE_NAMES += ["long_name_" * 21, "long_name_" * 22]
SHORT_TEXT = st.text("abc!é🙂_", max_size=12)


def generate_table_names(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    styles = [("_", str.lower), ("_", str.upper), ("", str.title), (" ", str.title)]
    sampled_styles = rng.choices(styles, k=count)
    names = (
        separator.join(map(case_fn, rng.sample(WORDS, rng.randint(1, 4))))
        for separator, case_fn in sampled_styles
    )
    return sorted({*names, *EDGE_CASE_NAMES})


def profile_names(spark, names, prefix: str = ""):
    profiles_df = frame(spark, "name string", zip(names)).selectExpr(
        "name", *profile_exprs("name")
    )
    return profiles_df.toDF(*(prefix + column for column in profiles_df.columns))


def make_inputs(spark, folder, hits, rules) -> Inputs:
    return Inputs(
        spark,
        write_tables(
            folder, **tiny_catalog.TABLES | {"asset_hits": hits, "lineage_rules": rules}
        ),
    )


@settings(deadline=None, max_examples=1000)
@given(
    SHORT_TEXT,
    SHORT_TEXT,
    st.integers(0, 5),
    st.dictionaries(st.integers(95, 99), st.integers(0, 3)),
)
def test_names_share_prefix_key_whose_bound_covers_their_overlap(a, b, depth, counts):
    overlap = sum(
        block.size for block in SequenceMatcher(None, a, b).get_matching_blocks()
    )
    key_generator = PrefixKeyGenerator(counts)
    depth = min(depth, overlap)
    entries = []
    for name in (a, b):
        keys, max_overlaps = key_generator.keys(
            *(sorted_tokens := key_generator.rarest_first(name)),
            len(name) - overlap,
            depth,
        )
        suffix_profiles = compute_suffix_profiles(*sorted_tokens).view(np.uint64)[
            :, max_overlaps - depth
        ]
        entries.append(
            dict(zip(keys.tolist(), zip(max_overlaps.tolist(), suffix_profiles.T)))
        )

    def compute_overlap_bound(entry, other_entry) -> int:
        return entry[0] - int(np.bitwise_count(entry[1] & ~other_entry[1]).sum())

    entry_pairs = [
        [side[key] for side in entries] for key in entries[0].keys() & entries[1].keys()
    ]
    assert any(
        min(compute_overlap_bound(*pair), compute_overlap_bound(*pair[::-1])) >= overlap
        for pair in entry_pairs
    )


def test_key_depth_increases_with_key_budget():
    assert [
        compute_key_depth((5, 5), 13, key_budget)
        for key_budget in (0, 21, 126, 1024, 10**9)
    ] == [1, 2, 4, 7, 8]
    assert (
        compute_key_depth((5, 5), 2, 1024) == 2
        and compute_key_depth((0, 0), 0, 1024) == 0
        and compute_key_depth((90, 90), 200, 1024) == 1
    )


@pytest.mark.parametrize(("threshold", "share"), [(0.63, 0.3), (0.7, 0.1), (0.8, 0.03)])
def test_prefix_index_keeps_all_matches_and_prunes_most_pairs(
    spark, monkeypatch, threshold, share
):
    monkeypatch.setattr("lineweave.operators.prefix_index.KEY_FACTOR", 50)
    sources = generate_table_names(1, 300)
    targets = generate_table_names(2, 300)
    queries_df = profile_names(spark, sources, "src_").selectExpr(
        "*", "1L AS scope_key", f"{threshold}D AS min_score"
    )
    targets_df = profile_names(spark, [*targets, None]).selectExpr(
        "*", "explode(array(1L, 2L)) AS scope_key"
    )
    index = PrefixIndex.of(queries_df, targets_df)
    candidates = rows(index.candidates().select("src_name", "name"))
    matches = {pair for pair in product(sources, targets) if score(*pair) >= threshold}
    assert (
        len(candidates) == len(set(candidates))
        and len(matches) > 30
        and matches <= set(candidates)
    )
    assert index.meetings().select(
        "src_number", "number"
    ).distinct().count() < share * len(sources) * len(targets)


def test_subsequence_filter_keeps_all_matches_and_prunes_most_upper_bound_false_positives(
    spark,
):
    rng = random.Random(3)
    random_names = [
        "".join(rng.choices("abé🙂", k=rng.randint(0, 14))) for _ in range(60)
    ]
    sources, targets = (
        [*generate_table_names(seed, 150), *random_names] for seed in (1, 2)
    )
    pairs_df = profile_names(spark, sources, "src_").join(profile_names(spark, targets))
    results_df = pairs_df.selectExpr(
        "*", "explode(array(-1D, 0.3D, 0.7D, 0.8D, 1D)) AS min_score"
    ).selectExpr(
        "src_name",
        "name",
        "min_score",
        f"{score_upper_bound('src_', '')} >= min_score",
        passes_subsequence_filter("src_", "", "min_score"),
    )
    results = rows(results_df)
    assert all(
        passes_filter
        for a, b, threshold, _, passes_filter in results
        if score(a, b) >= threshold
    )
    false_positive_flags = [
        passes_filter
        for a, b, threshold, passes_upper_bound, passes_filter in results
        if threshold == 0.8
        and passes_upper_bound
        and score(a, b) < threshold
        and a not in random_names
    ]
    assert sum(false_positive_flags) < len(false_positive_flags) / 2


def make_tenant_hits(num_copies: int) -> list[dict]:
    """Build hits for copies of a table pair, plus variants with an extra column, a nested column and duplicate names."""
    hits = []
    columns = {
        "r1/app": ["order_id", "order_no", "amount"],
        "r2": ["order_key", "order_nr", "amounts"],
    }
    extra_columns = {
        0: ["order_ref"],
        1: ["nested/order_no"],
        2: ["x/amount", "y/amount"],
    }
    for copy_index, (parent_path, names) in product(
        range(num_copies + len(extra_columns)), columns.items()
    ):
        hits.append(make_dataset(table := f"{parent_path}/t{copy_index}", table))
        hits += [
            make_element(f"{table}/{name}", f"{table}/{name}")
            for name in names + extra_columns.get(copy_index, [])
        ]
    return hits


def get_plan_nodes_above_index_scan(df) -> set[str]:
    """Return the physical plan node types between each saved index scan and the join that consumes it."""
    nodes = iter(
        json.loads(df._jdf.queryExecution().executedPlan().initialPlan().toJSON())
    )
    scan_ancestors = []

    def visit(ancestors: list[str]) -> None:
        node = next(nodes)
        node_type = node["class"].rpartition(".")[2]
        if "name_index_" in json.dumps(node.get("tableIdentifier")):
            scan_ancestors.append(ancestors)
        for _ in range(node["num-children"]):
            visit([] if node_type.endswith("JoinExec") else [*ancestors, node_type])

    visit([])
    assert scan_ancestors
    return {node_type for ancestors in scan_ancestors for node_type in ancestors}


def test_saved_index_returns_same_pairs_and_is_not_shuffled(
    spark, tmp_path, large_scale
):
    rules = [make_rule(scores=("0.7", "0.8")), make_rule(".*", "{name}", "{name}")]
    inputs = make_inputs(spark, tmp_path, tiny_catalog.TABLES["asset_hits"], rules)
    index_dir = str(tmp_path / "the index's home")
    with pytest.raises(ValueError, match="no name index"):
        NameIndex.open(spark, index_dir)
    save_name_index(inputs.assets(), index_dir)
    # Simulate a new session: the index files exist, but their tables are not registered in the Spark catalog.
    for table in spark.catalog.listTables(pattern="name_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    indexed_matches = match_indexed(
        inputs["lineage_rules"], NameIndex.open(spark, index_dir), RUN_TIME
    )
    assert_rows(
        indexed_matches.all_pairs(),
        rows(match(inputs["lineage_rules"], inputs.assets(), RUN_TIME).all_pairs()),
    )
    for pairs_df in (
        indexed_matches.datasets.matcher.pairs(),
        indexed_matches.element_pairs,
    ):
        assert not any(
            "Exchange" in node_type
            for node_type in get_plan_nodes_above_index_scan(pairs_df)
        )


def test_cli_saves_and_uses_index(spark, tmp_path):
    tables_dir = make_inputs(
        spark,
        tmp_path,
        tiny_catalog.TABLES["asset_hits"],
        [make_rule(scores=("0.7", "0.8"))],
    ).folder
    cli.main(["index", "--tables", tables_dir, "--output", f"{tables_dir}/index"])
    cli.main(
        [
            "direct",
            "--tables",
            tables_dir,
            "--index",
            f"{tables_dir}/index",
            "--output",
            f"{tables_dir}/out",
        ]
    )
    assert Store(spark, f"{tables_dir}/out").read("edges").count() == 5
