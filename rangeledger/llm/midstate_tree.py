"""A Merkle tree tile that caches each parent's SHA-256 midstate before every child.

Digests are 64 bytes of lowercase hex, exactly one SHA-256 block. The midstate before a child therefore covers all of
its left siblings, so recomputing the root only hashes the replacement and its right siblings.
"""

from __future__ import annotations

from binascii import hexlify
from collections.abc import Iterable, Sequence
from hashlib import sha256
from typing import Any, NamedTuple


class Slot(NamedTuple):
    """One proof step: a child's ``left`` and ``right`` siblings, and the hash ``state`` after the left siblings."""

    state: Any
    left: bytes
    right: bytes


class MidstateTree:
    """A Merkle subtree with ``height`` levels above its leaves. Each parent hashes up to ``arity`` adjacent children.

    ``tile_proof`` holds the left and right siblings on the path from this tile's ``top`` to the root of the full tree.
    """

    def __init__(
        self,
        digests: Sequence[bytes],
        arity: int,
        height: int,
        tile_proof: Iterable[tuple[bytes, bytes]] = (),
    ):
        self._arity = arity
        self._levels: list[list[Slot]] = []
        for _ in range(height):
            digests = self._add_level(digests)
        (self.top,) = digests
        self._above = [Slot(sha256(left), left, right) for left, right in tile_proof]

    def path(self, leaf_index: int) -> list[Slot]:
        """Return the proof path from the leaf at ``leaf_index`` to the root."""
        local_path = [
            slots[leaf_index // self._arity**level]
            for level, slots in enumerate(self._levels)
        ]
        return local_path + self._above

    def _add_level(self, children: Sequence[bytes]) -> list[bytes]:
        slots, parents = [], []
        for start in range(0, len(children), self._arity):
            siblings = children[start : start + self._arity]
            state = sha256()
            for i, child in enumerate(siblings):
                slots.append(
                    Slot(
                        state.copy(),
                        b"".join(siblings[:i]),
                        b"".join(siblings[i + 1 :]),
                    )
                )
                state.update(child)
            parents.append(hexlify(state.digest()))
        self._levels.append(slots)
        return parents


def fold(replacement: bytes, path: Iterable[Slot]) -> bytes:
    """Recompute the root with ``replacement`` as the leaf at the start of ``path``."""
    for slot in path:
        state = slot.state.copy()
        state.update(replacement + slot.right)
        replacement = hexlify(state.digest())
    return replacement
