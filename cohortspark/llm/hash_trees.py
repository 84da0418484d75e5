"""A persistent Merkle tree over one block of leaves. Digests are lowercase SHA-256 hex strings."""

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

# One level of an inclusion proof: the concatenated digests of the left and of the right siblings.
ProofStep = tuple[str, str]


class MerkleNode(NamedTuple):
    """An immutable node that can be shared across versions of a tree."""

    digest: str
    children: tuple[Self, ...] = ()

    @classmethod
    def above(cls, children: Sequence[Self]) -> Self:
        """Create the parent node of ``children``."""
        return cls(
            _sha256("".join([child.digest for child in children])), tuple(children)
        )

    def with_leaf(self, path: Sequence[int], digest: str) -> list[Self]:
        """Build a new tree version by path copying, with the leaf at ``path`` set to ``digest``.

        Returns the new nodes from leaf to root. All other nodes are shared with this version.
        """
        ancestors = [self]
        for index in path[:-1]:
            ancestors.append(ancestors[-1].children[index])
        copies = [MerkleNode(digest)]
        for (_, children), index in zip(reversed(ancestors), reversed(path)):
            copies.append(
                MerkleNode.above(
                    (*children[:index], copies[-1], *children[index + 1 :])
                )
            )
        return copies

    def paths(
        self, proof: list[ProofStep], path: tuple = ()
    ) -> Iterator[tuple[tuple, list[ProofStep]]]:
        """Yield each leaf's path and inclusion proof, which ends with this node's ``proof``."""
        if not self.children:
            yield path, proof
        digests = [child.digest for child in self.children]
        for index, child in enumerate(self.children):
            step = "".join(digests[:index]), "".join(digests[index + 1 :])
            yield from child.paths([step, *proof], (*path, index))


def build_merkle_tree(leaves: Sequence[str], arity: int, height: int) -> MerkleNode:
    """Build ``height`` levels with up to ``arity`` children per node, and return the root."""
    nodes = [MerkleNode(digest) for digest in leaves]
    for _ in range(height):
        nodes = [
            MerkleNode.above(nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
    (root,) = nodes
    return root


def compute_path_digests(digest: str, proof: Sequence[ProofStep]) -> list[str]:
    """Return ``digest`` followed by the ancestor digests computed from ``proof``."""
    digests = [digest]
    for left, right in proof:
        digests.append(_sha256(left + digests[-1] + right))
    return digests


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
