"""Store an aligned subtree of a Merkle tree as a flat array of digests in van Emde Boas layout.

The tree is split at half its height. The top half is stored first, followed by each subtree below
it, all laid out recursively. A root-to-leaf path therefore touches few pages regardless of page
size (Prokop, 1999), and nodes are located by index arithmetic instead of pointers.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np

DIGEST_BYTES = 32
_HEX_DIGITS = 2 * DIGEST_BYTES

# A node's left and right siblings, each side as concatenated hex digests.
ProofStep = tuple[str, str]


def node_count(arity: int, levels: int) -> int:
    """Return the number of nodes in a complete tree."""
    return (arity**levels - 1) // (arity - 1)


def node_positions(
    arity: int, levels: int, depth: int, index: np.ndarray
) -> np.ndarray:
    """Map left-to-right node indices at ``depth`` to array positions in the layout of a complete tree."""
    if levels == 1:
        return np.zeros_like(index)
    top_levels = levels // 2
    if depth < top_levels:
        return node_positions(arity, top_levels, depth, index)
    subtree, local_index = np.divmod(index, arity ** (depth - top_levels))
    start = node_count(arity, top_levels) + subtree * node_count(
        arity, levels - top_levels
    )
    return start + node_positions(
        arity, levels - top_levels, depth - top_levels, local_index
    )


def tree_height(arity: int, num_leaves: int) -> int:
    """Return the number of hashing rounds needed to reduce ``num_leaves`` leaves to a single root."""
    height = 0
    while arity**height < num_leaves:
        height += 1
    return height


@dataclass(frozen=True)
class Block:
    """A Merkle subtree with ``size`` leaves at level 0. Unused slots to their right are zero-filled."""

    arity: int
    height: int
    size: int
    nodes: np.ndarray

    @classmethod
    def load(cls, arity: int, height: int, size: int, node_bytes: bytes) -> "Block":
        """Deserialize a block from the bytes of its nodes."""
        return cls(
            arity,
            height,
            size,
            np.frombuffer(node_bytes, np.uint8).reshape(-1, DIGEST_BYTES),
        )

    @classmethod
    def build(cls, arity: int, height: int, leaves: bytes) -> "Block":
        """Build a block from concatenated leaf digests. A parent is the SHA-256 of its children's hex, even for one child."""
        nodes = np.zeros((node_count(arity, height + 1), DIGEST_BYTES), np.uint8)
        block = cls(arity, height, len(leaves) // DIGEST_BYTES, nodes)
        stride = arity * _HEX_DIGITS
        block._store(0, leaves)
        for level in range(height):
            children = block._hex(level, np.arange(block._width(level))).encode()
            parents = (
                sha256(children[start : start + stride]).digest()
                for start in range(0, len(children), stride)
            )
            block._store(level + 1, b"".join(parents))
        return block

    @property
    def root(self) -> bytes:
        """The root digest, stored first in the layout."""
        return self.nodes[0].tobytes()

    def _width(self, level: int) -> int:
        return -(-self.size // self.arity**level)

    def _address(self, level: int, index: np.ndarray) -> np.ndarray:
        return node_positions(self.arity, self.height + 1, self.height - level, index)

    def _store(self, level: int, digests: bytes) -> None:
        slots = self._address(level, np.arange(self._width(level)))
        self.nodes[slots] = np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)

    def _hex(self, level: int, index: np.ndarray) -> str:
        return self.nodes[self._address(level, index)].tobytes().hex()

    def _steps(self, level: int, index: np.ndarray) -> list[ProofStep]:
        first_sibling = index - index % self.arity
        siblings = self._hex(
            level, (first_sibling[:, None] + np.arange(self.arity)).ravel()
        )
        starts = np.arange(len(index)) * self.arity
        offsets = np.stack(
            [
                starts,
                starts + index - first_sibling,
                starts + np.minimum(self._width(level) - first_sibling, self.arity),
            ]
        )
        return [
            (siblings[start:pos], siblings[pos + _HEX_DIGITS : end])
            for start, pos, end in (offsets.T * _HEX_DIGITS).tolist()
        ]

    def paths(self, leaf_indices: np.ndarray) -> tuple[list[ProofStep], np.ndarray]:
        """Return the distinct proof steps for the given leaves and each leaf's step indices, from leaf to root."""
        steps: list[ProofStep] = []
        step_indices = np.empty((len(leaf_indices), self.height), np.int64)
        for level in range(self.height):
            ancestors, inverse = np.unique(
                leaf_indices // self.arity**level, return_inverse=True
            )
            step_indices[:, level] = len(steps) + inverse
            steps += self._steps(level, ancestors)
        return steps, step_indices
