"""A Merkle manifest of a dataset, with an inclusion proof per row and a version per change.

Each source's leaves form a tree, and the source roots (subroots) form a top-level tree. Trees are
partitioned into aligned blocks, each a whole subtree. Block roots are the nodes of the next tier.

Trees are immutable. Changing a leaf creates a version by path copying: the leaf's ancestors are
copied and all other nodes are shared. Each block receives the proof from its own root to the
manifest root, propagated down tier by tier, so the task that copies a path within a block can also
extend it to the top. This avoids skew on the few upper blocks that every version passes through.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.llm.hash_trees import (
    MerkleNode,
    compute_path_digests,
    build_merkle_tree,
)
from cohortspark.operators.measures import total
from cohortspark.operators.ordered import with_running_aggregates
from cohortspark.session import create_small_dataframe
from cohortspark.sources.files import Folder
from cohortspark.sources.scratch import materialise

# Maximum leaves per block. A block spans as many tree levels as fit within this limit.
BLOCK_LEAVES = 4096

_LAYOUT_FILE = "layout.json"
_TIER_SCHEMA = "tree string, position long, width long, digest string"
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_PATHS_SCHEMA = (
    f"subroot string, root string, proof {_PROOF_TYPE}, copies array<string>"
)


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Hash ``fields`` with SHA-256, encoding each as ``<byte length>:<value>``, or ``-`` if null.

    The length prefixes keep field boundaries unambiguous.
    """
    texts = [field.cast("string") for field in fields]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its proof, without access to the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


@dataclass(frozen=True)
class _TierPartitioner:
    """Partitions tiers into blocks.

    For each ``tree``, a tier has one ``digest`` per ``position`` from 0 to ``width - 1``.
    """

    arity: int
    levels: int

    @property
    def size(self) -> int:
        return self.arity**self.levels

    def tiers_from(self, base_tier: DataFrame) -> list[DataFrame]:
        """Return ``base_tier`` and all tiers above it. The last contains only each tree's root."""
        tiers = [base_tier]
        max_width = base_tier.select(F.max("width")).first()[0] or 1
        while len(tiers) == 1 or max_width > 1:
            tiers.append(self._roots(tiers[-1]))
            max_width = -(-max_width // self.size)
        return tiers

    def amended(
        self, tiers: Sequence[DataFrame], updates: DataFrame
    ) -> tuple[list[DataFrame], DataFrame]:
        """Propagate ``updates`` up from the base tier; return the new tiers and updated roots."""
        updated_tiers = [_apply_digest_updates(tiers[0], updates)]
        for tier in tiers[1:]:
            updates = self._roots(self.below(updated_tiers[-1], self.parents(updates)))
            updated_tiers.append(_apply_digest_updates(tier, updates))
        return updated_tiers, updates

    def parents(self, nodes: DataFrame) -> DataFrame:
        """Return the ``tree`` and ``position`` of these nodes' block roots in the tier above."""
        return nodes.select("tree", self._block().alias("position")).distinct()

    def below(self, tier: DataFrame, parents: DataFrame) -> DataFrame:
        """Filter ``tier`` to all nodes in the blocks rooted at ``parents``."""
        keyed_tier = tier.withColumn("place", _node_join_key(self._block()))
        return keyed_tier.join(parents.select(_node_join_key()), "place", "semi").drop(
            "place"
        )

    def with_paths(self, tier: DataFrame, parent_paths: DataFrame) -> DataFrame:
        """Add the ``_PATHS_SCHEMA`` columns to a tier.

        ``parent_paths`` provides the ``subroot`` and ``proof`` of each ``block``. For a node with
        a ``new_digest``, ``copies`` contains the recomputed digests on its path to the root.
        """
        paths_schema = StructType.fromDDL(_PATHS_SCHEMA)
        arrow_schema = to_arrow_schema(paths_schema)

        def add_block_paths(nodes: pa.Table, parent_path: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("position").drop_columns("block")
            rows = self._paths(nodes, *parent_path.to_pylist()) if len(nodes) else []
            paths = pa.Table.from_pylist(rows, arrow_schema)
            return pa.table(
                nodes.columns + paths.columns, nodes.column_names + arrow_schema.names
            )

        paths_by_block = parent_paths.select(
            "tree", "block", "subroot", "proof"
        ).groupBy("tree", "block")
        output_schema = StructType(
            tier.schema.toNullable().fields + paths_schema.fields
        )
        return (
            self._grouped(tier)
            .cogroup(paths_by_block)
            .applyInArrow(add_block_paths, output_schema)
        )

    def _block(self) -> Column:
        return F.expr(f"position DIV {self.size:d}")

    def _grouped(self, tier: DataFrame) -> GroupedData:
        return tier.withColumn("block", self._block()).groupBy("tree", "block")

    def _roots(self, tier: DataFrame) -> DataFrame:
        return materialise(
            self._grouped(tier).applyInArrow(
                lambda nodes: self._root(nodes), _TIER_SCHEMA
            )
        )

    def _subtree(self, nodes: pa.Table) -> MerkleNode:
        """Build a block's subtree.

        A partial last block still has all ``levels``, unless the whole tree has fewer.
        """
        height, width = 0, nodes["width"][0].as_py()
        while height < self.levels and self.arity**height < width:
            height += 1
        return build_merkle_tree(nodes["digest"].to_pylist(), self.arity, height)

    def _root(self, nodes: pa.Table) -> pa.Table:
        parent_width = -(-nodes["width"][0].as_py() // self.size)
        columns = {
            "tree": nodes["tree"][:1],
            "position": nodes["block"][:1],
            "width": [parent_width],
        }
        return pa.table(
            columns | {"digest": [self._subtree(nodes.sort_by("position")).digest]}
        )

    def _paths(self, nodes: pa.Table, parent_path: dict) -> list[dict]:
        tree = self._subtree(nodes)
        parent_proof = [tuple(step.values()) for step in parent_path["proof"]]
        root_fields = {
            "subroot": parent_path["subroot"],
            "root": compute_path_digests(tree.digest, parent_proof)[-1],
        }
        rows = []
        for (leaf_path, proof), new_digest in zip(
            tree.paths(parent_proof), nodes["new_digest"].to_pylist()
        ):
            path_digests = []
            if new_digest is not None:
                *block_digests, block_root = (
                    node.digest for node in tree.with_leaf(leaf_path, new_digest)
                )
                path_digests = block_digests + compute_path_digests(
                    block_root, parent_proof
                )
            rows.append(root_fields | {"proof": proof, "copies": path_digests})
        return rows


@dataclass(frozen=True)
class Manifest:
    """The stored tiers of the per-source Merkle trees and of the tree over their subroots."""

    _blocks: _TierPartitioner
    _within_sources: list[DataFrame]
    _across_sources: list[DataFrame]

    @classmethod
    def build(
        cls, leaves: DataFrame, arity: int = 2, block_leaves: int = BLOCK_LEAVES
    ) -> Self:
        """Build a manifest from ``source``, ``doc_id`` and ``leaf``; other columns are ignored.

        Each source's leaves are sorted by ``doc_id``, then by digest, and duplicates are kept.
        Rows with a null id or leaf are dropped. Sources are sorted in byte order, nulls first.
        Each group of ``arity`` consecutive nodes gets a parent, including a partial last group,
        until one root remains. Only digests are read, so cost is independent of text length.

        ``block_leaves`` bounds per-task memory and does not affect results.
        """
        if not 2 <= arity <= block_leaves:
            raise ValueError("The arity must be at least 2, and at most block_leaves.")
        levels = max(level for level in range(1, 64) if arity**level <= block_leaves)
        partitioner = _TierPartitioner(arity, levels)
        nodes = leaves.selectExpr(
            "string(source) AS tree", "bigint(doc_id)", "leaf AS digest"
        )
        nodes = nodes.dropna(subset=["doc_id", "digest"])
        source_tiers = partitioner.tiers_from(
            _assign_positions(nodes, "doc_id", "digest")
        )
        subroots = source_tiers[-1].selectExpr("'' AS tree", "tree AS source", "digest")
        return cls(
            partitioner,
            source_tiers,
            partitioner.tiers_from(_assign_positions(subroots, "source")),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a manifest written by ``save``."""
        manifest_dir = Folder(spark, folder)
        layout = json.loads(manifest_dir.read_text(_LAYOUT_FILE))
        tiers = [
            [spark.read.parquet(manifest_dir.path(name)) for name in names]
            for names in layout["tiers"]
        ]
        return cls(_TierPartitioner(layout["arity"], layout["levels"]), *tiers)

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. A partially written manifest cannot be loaded."""
        manifest_dir = Folder(self._within_sources[0].sparkSession, folder)
        tier_names = []
        for prefix, tiers in (
            ("sources", self._within_sources),
            ("top", self._across_sources),
        ):
            tier_names.append([f"{prefix}-{height}" for height in range(len(tiers))])
            for name, tier in zip(tier_names[-1], tiers):
                tier.write.parquet(manifest_dir.path(name))
        manifest_dir.create_text(
            _LAYOUT_FILE, json.dumps(vars(self._blocks) | {"tiers": tier_names})
        )

    @property
    def root(self) -> str | None:
        """The Merkle root of the dataset, or None if it is empty."""
        root_row = self._across_sources[-1].first()
        return root_row and root_row.digest

    def subroots(self) -> DataFrame:
        """Return the ``subroot`` of each ``source``, to identify sources two releases share."""
        return self._within_sources[-1].selectExpr(
            "tree AS source", "digest AS subroot"
        )

    def changes_since(self, previous: Self) -> DataFrame:
        """Return each ``source`` and ``doc_id`` whose leaves differ from those in ``previous``.

        ``change`` is added, removed or altered. A different number of duplicates counts as altered.
        """

        def get_signed_leaves(manifest: Self, sign: int) -> DataFrame:
            leaves = manifest._within_sources[0]
            return leaves.selectExpr(
                "tree AS source", "doc_id", "digest", f"{sign} AS sign"
            )

        by_digest = (
            get_signed_leaves(self, 1)
            .union(get_signed_leaves(previous, -1))
            .groupBy("source", "doc_id", "digest")
        )
        digest_stats = by_digest.agg(
            *(F.expr(f"{f}(sign) AS {f}") for f in ("sum", "min", "max"))
        )
        change_expr = """CASE WHEN min(min) > 0 THEN 'added' WHEN max(max) < 0 THEN 'removed'
                         WHEN bool_or(sum != 0) THEN 'altered' END AS change"""
        return (
            digest_stats.groupBy("source", "doc_id")
            .agg(F.expr(change_expr))
            .dropna(subset="change")
        )

    def amended(self, changes: DataFrame) -> Self:
        """Return a new manifest with all ``changes`` applied; see ``versions`` for their schema.

        Only blocks above changed leaves are rehashed, and only their roots and the new leaves are
        stored. Everything else is shared with this manifest, which is unchanged. Leaves keep their
        positions, so the result matches a full rebuild unless a source has duplicate ids.

        Each amendment adds one join to later reads. ``save`` writes a full snapshot.
        """
        leaves = self._within_sources[0].join(_aggregate_new_digests(changes), "digest")
        leaves = materialise(
            leaves.selectExpr("tree", "position", "new_digest AS digest")
        )
        source_tiers, subroots = self._blocks.amended(self._within_sources, leaves)
        subroots = subroots.selectExpr("tree AS changed", "digest")
        source_positions = self._across_sources[0].drop("digest")
        subroots = materialise(
            source_positions.join(subroots, F.expr("source <=> changed"))
        )
        top_tiers, _ = self._blocks.amended(self._across_sources, subroots)
        return replace(self, _within_sources=source_tiers, _across_sources=top_tiers)

    def proofs(self, docs: DataFrame) -> DataFrame:
        """Return the leaves and proofs for each ``doc_id`` in ``docs``, in the ``versions`` schema.

        Only blocks on their paths are hashed. Ids are deduplicated, and unknown ids yield no rows.
        """
        doc_ids = materialise(docs.selectExpr("bigint(doc_id) AS doc_id").distinct())
        path_nodes = self._within_sources[0].join(doc_ids, "doc_id", "semi")
        pruned_tiers = []
        for tier in self._within_sources[:-1]:
            path_nodes = materialise(self._blocks.parents(path_nodes))
            pruned_tiers.append(self._blocks.below(tier, path_nodes))
        proofs = replace(
            self, _within_sources=[*pruned_tiers, self._within_sources[-1]]
        ).versions()
        return proofs.join(doc_ids, "doc_id", "semi").select(proofs.columns)

    def versions(self, changes: DataFrame | None = None) -> DataFrame:
        """Return ``source``, ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` per leaf.

        A proof lists the siblings ``before`` and ``after`` the path, from the leaf to the root.

        ``changes`` maps ``leaf`` digests to ``new_leaf`` digests; on conflict, the lowest is used.
        Each changed leaf creates its own version: ``copies`` lists the new digests from the leaf
        up, and ``version_root`` is the new root. Unchanged leaves have empty ``copies`` and keep
        the original root.
        """
        spark = self._within_sources[0].sparkSession
        null_digest = F.lit(None).cast("string")
        root_rows = [("", 0, None, [])] if self.root else []
        parent_paths = create_small_dataframe(
            spark,
            root_rows,
            f"tree string, block long, subroot string, proof {_PROOF_TYPE}",
        )

        def propagate_paths(
            tiers: list[DataFrame], parent_paths: DataFrame
        ) -> DataFrame:
            for tier in reversed(tiers):
                tier_paths = self._blocks.with_paths(
                    tier.withColumn("new_digest", null_digest), parent_paths
                )
                parent_paths = tier_paths.withColumnRenamed("position", "block")
            return parent_paths

        parent_paths = propagate_paths(self._across_sources[:-1], parent_paths)
        parent_paths = parent_paths.selectExpr(
            "source AS tree", "0L AS block", "digest AS subroot", "proof"
        )
        parent_paths = materialise(
            propagate_paths(self._within_sources[1:-1], parent_paths)
        )

        leaves = self._within_sources[0]
        if changes is None:
            leaves = leaves.withColumn("new_digest", null_digest)
        else:
            leaves = leaves.join(_aggregate_new_digests(changes), "digest", "left")
        return self._blocks.with_paths(leaves, parent_paths).selectExpr(
            "tree AS source",
            "doc_id",
            "digest AS leaf",
            "subroot",
            "root",
            "proof",
            "copies",
            "coalesce(try_element_at(copies, -1), root) AS version_root",
        )


def _aggregate_new_digests(changes: DataFrame) -> DataFrame:
    changes_by_digest = changes.where("new_leaf != leaf").groupBy(
        F.col("leaf").alias("digest")
    )
    return changes_by_digest.agg(F.min("new_leaf").alias("new_digest"))


def _node_join_key(position: Column | None = None) -> Column:
    """Combine a node's tree and position into a struct join key, so that null trees also match."""
    position = F.col("position") if position is None else position
    return F.struct("tree", position.alias("position")).alias("place")


def _apply_digest_updates(tier: DataFrame, updates: DataFrame) -> DataFrame:
    updates = updates.select(_node_join_key(), F.col("digest").alias("copied"))
    joined = tier.withColumn("place", _node_join_key()).join(updates, "place", "left")
    return joined.withColumn("digest", F.coalesce("copied", "digest")).select(
        tier.columns
    )


def _assign_positions(nodes: DataFrame, *order_cols: str) -> DataFrame:
    """Number each tree's nodes. Range partitioning spreads a tree of any size across tasks."""
    row_count = total(F.lit(1))
    running_counts = with_running_aggregates(
        nodes.withColumn("order", F.struct(*order_cols)),
        "order",
        by=["tree"],
        up_to={"so_far": row_count},
        onwards={"to_come": row_count},
    )
    position_exprs = "so_far - 1 AS position", "so_far + to_come - 1 AS width"
    return materialise(running_counts.selectExpr(*nodes.columns, *position_exprs))
