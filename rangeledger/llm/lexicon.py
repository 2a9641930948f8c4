"""A minimal acyclic transducer from words to token ids (Mihov and Maurel 2000), stored as one table of arcs.

Each id is emitted on the earliest arc that determines it. Equivalent states are then merged, so words share
suffixes as well as prefixes. The table is an Arrow file that every Python worker on a machine memory-maps
without parsing or copying it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rangeledger.llm.arrays import (
    to_bytes_and_offsets,
    concat_lists,
    lengths_to_offsets,
)

# Word terminator. This byte never occurs in UTF-8.
_END_OF_WORD = b"\xff"

Arc = tuple[int, int, tuple[int, ...]]


def compile_lexicon(word_to_ids: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build the minimal transducer that maps exactly these UTF-8 words to their ids, serialized as an Arrow file."""
    states: dict[tuple[Arc, ...], int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple[int, ...]]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            arc_entries = list(group)
            common_ids = (
                commonprefix([ids for _, ids in arc_entries])
                if len(arc_entries) > 1
                else arc_entries[0][1]
            )
            target = (
                0
                if label == _END_OF_WORD[0]
                else build_state(arc_entries, depth + 1, len(common_ids))
            )
            arcs.append((label, target, common_ids[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted((word + _END_OF_WORD, tuple(ids)) for word, ids in word_to_ids.items()),
        0,
        0,
    )
    rows = [
        (state << 8 | label, target, ids)
        for arcs, state in states.items()
        for label, target, ids in arcs
    ]
    arc_type = pa.struct(
        [("origin", pa.int64()), ("target", pa.int64()), ("ids", pa.list_(pa.int32()))]
    )
    batch = pa.RecordBatch.from_struct_array(pa.array(rows, arc_type))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A compiled transducer, memory-mapped from a local file. Arcs are sorted by state and label, start state last."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.origins = arcs["origin"].to_numpy()
        self.targets = arcs["target"].to_numpy()
        self.ids = arcs["ids"]

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the binary words found in the lexicon, and the token ids of those words.

        Traversal is vectorized across all words, one byte per step.
        """
        labels, offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(words, _END_OF_WORD, b"")
        )
        found = np.zeros(len(words), bool)
        path = np.zeros(len(labels), np.int64)
        active = np.arange(len(words) if len(self.origins) else 0)
        positions = offsets[active]
        states = np.repeat(self.origins[-1:] >> 8, len(active))
        while len(active):
            arc_keys = states << 8 | labels[positions]
            arcs = path[positions] = np.searchsorted(self.origins[:-1], arc_keys)
            has_arc = self.origins[arcs] == arc_keys
            at_end = labels[positions] == _END_OF_WORD[0]
            found[active[has_arc & at_end]] = True
            can_advance = has_arc & ~at_end
            active = active[can_advance]
            positions = positions[can_advance] + 1
            states = self.targets[arcs[can_advance]]
        lengths = np.diff(offsets)
        return found, concat_lists(
            self.ids.take(path[np.repeat(found, lengths)]),
            lengths_to_offsets(lengths[found]),
        )
