import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortspark.llm.corpus import read_table
from cohortspark.llm.hash_trees import build_merkle_tree
from cohortspark.llm.manifest import Manifest, compute_root_from_proof
from cohortspark.llm.queries import MANIFEST_FIELDS, manifest_audit
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import materialise
from tests.compare import assert_rows
from tests.llm.corpora import make_edge_case_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_merkle_levels(nodes: list[str], arity: int) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [
            sha256("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)
        ]
        levels.append(nodes)
    return levels


def build_merkle_proof(levels: list[list[str]], index: int, arity: int) -> list[dict]:
    proof = []
    for nodes in levels[:-1]:
        start = index - index % arity
        before = nodes[start:index]
        after = nodes[index + 1 : start + arity]
        proof.append({"before": "".join(before), "after": "".join(after)})
        index //= arity
    return proof


def brute_force_merkle_paths(leaves, changes: dict[str, str], arity: int) -> list[dict]:
    """Compute the expected proofs and versions by rebuilding the full tree for each change."""
    by_source, rows = defaultdict(list), []
    for source, doc_id, leaf in leaves:
        if None not in (doc_id, leaf):
            by_source[source].append((doc_id, leaf))
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        build_merkle_levels([leaf for _, leaf in sorted(by_source[name])], arity)
        for name in sources
    ]
    top_levels = build_merkle_levels([levels[-1][0] for levels in trees], arity)

    def rebuild_path(levels: list[list[str]], index: int, digest: str) -> list[str]:
        rebuilt = build_merkle_levels(
            [*levels[0][:index], digest, *levels[0][index + 1 :]], arity
        )
        return [nodes[index // arity**level] for level, nodes in enumerate(rebuilt)]

    for source_index, (source, levels) in enumerate(zip(sources, trees)):
        for leaf_index, (doc_id, leaf) in enumerate(sorted(by_source[source])):
            copies = []
            if changes.get(leaf, leaf) != leaf:
                *copies, subroot = rebuild_path(levels, leaf_index, changes[leaf])
                copies += rebuild_path(top_levels, source_index, subroot)
            rows.append(
                {
                    "source": source,
                    "doc_id": doc_id,
                    "leaf": leaf,
                    "subroot": levels[-1][0],
                    "root": top_levels[-1][0],
                    "proof": build_merkle_proof(levels, leaf_index, arity)
                    + build_merkle_proof(top_levels, source_index, arity),
                    "copies": copies,
                    "version_root": (copies or top_levels[-1])[-1],
                }
            )
    return rows


def make_leaves_df(spark, leaves):
    df = create_small_dataframe(
        spark, leaves, "source string, doc_id long, leaf string"
    ).repartition(3)
    return df.selectExpr(
        "*", "'clash' AS tree", "0 AS position", "0 AS digest", "0 AS block"
    )


@pytest.mark.parametrize(("arity", "block_leaves"), [(3, 4096), (3, 3), (2, 5)])
def test_proofs_and_versions_match_rebuilt_trees(spark, arity, block_leaves):
    sizes = {
        None: 2,
        "": 1,
        "a": 27,
        "B": 28,
        "é": 3,
        "￿": 4,
        "\U0001f600": 9,
        "hot": 82,
    }
    leaves = [
        (name, i // 2, sha256(f"{name} {i}"))
        for name in sizes
        for i in range(sizes[name])
    ]
    leaves += [leaves[-1], ("a", None, sha256("no id")), ("a", 99, None)]
    changes = {leaf: sha256(leaf) for _, _, leaf in leaves[:-1:2]} | {
        leaves[1][2]: leaves[1][2]
    }
    random.Random(1).shuffle(leaves)

    manifest = Manifest.build(make_leaves_df(spark, leaves), arity, block_leaves)
    actual_df = manifest.versions(
        create_small_dataframe(spark, changes.items(), "leaf string, new_leaf string")
    )
    expected = brute_force_merkle_paths(leaves, changes, arity)
    assert sorted(actual_df.toArrow().to_pylist(), key=repr) == sorted(
        expected, key=repr
    )
    assert manifest.root == expected[0]["root"]
    assert_rows(
        manifest.subroots(), {(row["source"], row["subroot"]) for row in expected}
    )
    assert actual_df.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root")
    ).isEmpty()


@pytest.mark.parametrize("leaves", [[], [("only", 1, sha256("one"))]])
def test_empty_and_single_leaf_manifests(spark, leaves):
    manifest = Manifest.build(make_leaves_df(spark, leaves))
    assert manifest.root == (leaves[0][2] if leaves else None)
    assert manifest.versions().toArrow().to_pylist() == brute_force_merkle_paths(
        leaves, {}, 2
    )


def test_leaf_update_copies_one_path_and_shares_other_nodes():
    def collect_node_ids(node) -> set[int]:
        return {id(node)}.union(*map(collect_node_ids, node.children))

    digests = [sha256(str(i)) for i in range(81)]
    tree = build_merkle_tree(digests, 3, 4)
    copies = tree.with_leaf((1, 0, 2, 1), "new")
    assert (
        collect_node_ids(copies[-1]) - collect_node_ids(tree) == set(map(id, copies))
        and len(copies) == 5
    )
    assert copies[-1] == build_merkle_tree([*digests[:34], "new", *digests[35:]], 3, 4)
    assert tree == build_merkle_tree(digests, 3, 4)


def brute_force_audit(rows: list[dict]) -> list[tuple]:
    def hash_row(row: dict) -> str:
        values = [row[name] for name in MANIFEST_FIELDS]
        return sha256(
            "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
        )

    received = [
        row | {"text": row["text"] and row["text"].replace("\n", "")} for row in rows
    ]
    leaves = [(row["source"], row["doc_id"], hash_row(row)) for row in rows]
    return [
        (
            *(row[name] for name in ("doc_id", "leaf", "subroot", "root")),
            sha256("".join(step["before"] + step["after"] for step in row["proof"])),
            row["version_root"],
            not row["copies"],
        )
        for row in brute_force_merkle_paths(
            leaves, dict(zip(map(hash_row, rows), map(hash_row, received))), 3
        )
    ]


def test_audit_flags_only_altered_texts_in_edge_case_rows(spark):
    rows = [
        (i, None if n % 3 else "é", "en", None, text)
        for n, (i, text) in enumerate(make_edge_case_rows())
    ]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = create_small_dataframe(spark, rows, schema).selectExpr(
        "*", "0 AS leaf", "0 AS new_leaf"
    )
    # Stripping line breaks is synthetic corruption for this test.
    actual_df = manifest_audit(docs, F.replace("text", F.lit("\n")))
    assert_rows(
        actual_df, brute_force_audit([dict(zip(MANIFEST_FIELDS, row)) for row in rows])
    )
    assert [row.doc_id for row in actual_df.filter("NOT verified").collect()] == [902]


def test_full_table_audit_matches_brute_force(spark, tiny_data):
    docs = read_table(spark, tiny_data, "documents")
    actual_df = manifest_audit(docs, F.replace("text", F.lit("\n")))
    rows = pq.read_table(f"{tiny_data}/documents.parquet").to_pylist()
    assert_rows(actual_df, brute_force_audit(rows))


def test_reloaded_manifest_preserves_proofs_and_detects_changes(spark, tmp_path):
    common_leaves = [
        (source, i, sha256(f"{source} {i}"))
        for source in (None, "a")
        for i in range(11)
    ]
    old_digest = sha256("first")
    new_digest = sha256("second")
    before = [
        *common_leaves,
        ("a", 20, old_digest),
        (None, 21, old_digest),
        ("gone", 22, old_digest),
    ]
    after = [
        *common_leaves,
        common_leaves[0],
        ("a", 20, new_digest),
        ("new", 22, old_digest),
    ]
    original = Manifest.build(make_leaves_df(spark, before), arity=3, block_leaves=9)
    original.save(str(tmp_path))
    loaded = Manifest.load(spark, str(tmp_path))
    assert_rows(
        loaded.versions().drop("proof"), original.versions().drop("proof").collect()
    )
    assert (
        loaded.versions()
        .filter(compute_root_from_proof(F.col("leaf"), F.col("proof")) != original.root)
        .isEmpty()
    )
    assert_rows(
        Manifest.build(make_leaves_df(spark, after)).changes_since(loaded),
        [
            (None, 0, "altered"),
            ("a", 20, "altered"),
            (None, 21, "removed"),
            ("gone", 22, "removed"),
            ("new", 22, "added"),
        ],
    )


RELEASE = [
    (source, i, sha256(f"{source} {i}"))
    for source, ids in {None: range(4), "lone": [50], "hot": range(100, 182)}.items()
    for i in ids
]


@pytest.fixture(scope="module")
def release(spark):
    return Manifest.build(make_leaves_df(spark, RELEASE), arity=3, block_leaves=9)


def make_changes_df(spark, changes):
    return create_small_dataframe(
        spark, changes, "leaf string, new_leaf string"
    ).withColumn("tree", F.lit(0))


def assert_same_paths(actual_df, expected: list[dict]):
    assert sorted(actual_df.toArrow().to_pylist(), key=repr) == sorted(
        expected, key=repr
    )


def test_amendments_match_full_rebuilds_and_preserve_earlier_versions(spark, release):
    history = [(release, RELEASE)]
    for ids in ({1, 50, 100, 101, 181}, {101, 140}):
        manifest, leaves = history[-1]
        changes = {leaf: sha256(leaf) for _, doc_id, leaf in leaves if doc_id in ids}
        noop_changes = [
            (leaves[0][2], None),
            (None, "no leaf"),
            (sha256("unknown"), "nowhere"),
        ]
        manifest = manifest.amended(
            make_changes_df(spark, [*changes.items()] * 2 + noop_changes)
        )
        history.append(
            (manifest, [(*row[:2], changes.get(row[2], row[2])) for row in leaves])
        )
    assert_same_paths(
        manifest.versions(), brute_force_merkle_paths(history[-1][1], {}, 3)
    )
    for version, leaves in history:
        assert version.root == brute_force_merkle_paths(leaves, {}, 3)[0]["root"]
    assert_rows(
        manifest.changes_since(history[1][0]),
        [("hot", i, "altered") for i in (101, 140)],
    )


@pytest.mark.parametrize("n_changes", [0, 1])
def test_amendment_materialises_only_nodes_on_changed_paths(
    spark, release, monkeypatch, n_changes
):
    row_counts = []

    def materialise_spy(df):
        row_counts.append((materialised_df := materialise(df)).count())
        return materialised_df

    monkeypatch.setattr("cohortspark.llm.manifest.materialise", materialise_spy)
    amended = release.amended(
        make_changes_df(spark, [(RELEASE[40][2], sha256("new"))] * n_changes)
    )
    assert set(row_counts) == {n_changes} and (amended.root != release.root) == bool(
        n_changes
    )


@pytest.mark.parametrize("ids", [[2, 130, 130, 181, 999, None], []])
def test_proofs_for_selected_ids_match_full_manifest(spark, release, ids):
    ids_df = create_small_dataframe(spark, zip(ids), "doc_id int").withColumn(
        "source", F.lit("clash")
    )
    expected = [
        row for row in brute_force_merkle_paths(RELEASE, {}, 3) if row["doc_id"] in ids
    ]
    assert_same_paths(release.proofs(ids_df), expected)
