"""Byte-level BPE tokenizer: pre-tokenization, pair merging and decoding."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rangeledger.llm.arrays import (
    Characters,
    to_binary_array,
    to_bytes_and_offsets,
    merge_by_mask,
    to_list_array,
    lengths_to_offsets,
)

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 and up, in order.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"
_LETTER, _NUMBER, _SPACE = np.arange(1, 4, dtype=np.uint8)
_LONG_WORD_BYTES = 128


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE vocabulary and merge rules.

    ``spellings`` holds the bytes of each token id, and ``merges`` maps a pair of ids to its rank and merged id.
    ``merge_table`` stores the same merges in three rows: pairs packed as sorted 64-bit keys, ranks and merged ids.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: Mapping[tuple[int, int], tuple[int, int]]
    merge_table: np.ndarray
    added_ids: Mapping[bytes, int]

    @classmethod
    def from_json(cls, content: str) -> ByteBpe:
        """Load Hugging Face ``tokenizers`` JSON, rejecting unsupported settings that would change the token ids."""
        config = json.loads(content)
        if unsupported := _find_unsupported_settings(config):
            raise ValueError(
                f"Only plain byte-level BPE is supported, but this tokenizer has {', '.join(unsupported)}"
            )
        vocabulary = config["model"]["vocab"]
        placeholder_codes = count(0x100)
        char_to_byte = {
            chr(byte if byte in _VISIBLE_BYTES else next(placeholder_codes)): byte
            for byte in range(256)
        }
        added_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token_bytes for token_bytes, token_id in added_ids.items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        return cls(
            spellings=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
            byte_ids=np.array([vocabulary[character] for character in char_to_byte]),
            merges=merges,
            merge_table=np.array(
                sorted((a << 32 | b, *merge) for (a, b), merge in merges.items())
            ).T.copy(),
            added_ids=added_ids,
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning a binary array of all words and each text's offsets into it.

        A word is an added token, an English contraction, whitespace, or a run of letters, numbers or
        other characters with an optional leading space.
        """
        characters = Characters(texts)
        added_spans = self._added_tokens(characters)
        is_word_start = _word_start_mask(
            characters, np.union1d(characters.offsets, added_spans)
        )
        for start, end in added_spans.reshape(-1, 2):
            is_word_start[start + 1 : end] = False
        starts = np.flatnonzero(is_word_start)
        data = to_bytes_and_offsets(texts)[0]
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        return to_binary_array(data, byte_offsets[starts]), np.searchsorted(
            starts, characters.offsets
        )

    def _added_tokens(self, characters: Characters) -> np.ndarray:
        """Return the spans of added tokens in the texts as a flat array of alternating start and end offsets."""
        found_tokens = [
            token
            for content in self.added_ids
            if (token := content.decode()) in characters.joined
        ]
        pattern = re.compile(
            "|".join(map(re.escape, sorted(found_tokens, key=len, reverse=True)))
        )
        text_bounds = pairwise(characters.offsets) if found_tokens else ()
        spans = [
            match.span()
            for start, end in text_bounds
            for match in pattern.finditer(characters.joined, start, end)
        ]
        return np.array(spans, np.int64).ravel()

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each binary word as token ids by repeatedly merging its lowest-ranked pair, leftmost first."""
        is_added_token = pc.is_in(
            words, pa.array(list(self.added_ids), pa.binary())
        ).to_numpy(False)
        use_scalar = is_added_token | (
            pc.binary_length(words).to_numpy() > _LONG_WORD_BYTES
        )
        scalar_ids = pa.array(
            map(self._merge_alone, words.filter(use_scalar).to_pylist()),
            pa.list_(pa.int32()),
        )
        return merge_by_mask(
            use_scalar, scalar_ids, self._merge_together(words.filter(~use_scalar))
        )

    def _merge_together(self, words: pa.Array) -> pa.ListArray:
        """Apply vectorized BPE, one merge per word per iteration. Each token stays at the index of its first byte."""
        data, offsets = to_bytes_and_offsets(words)
        ids = np.append(self.byte_ids[data], -1)
        is_active = np.ones(len(data), bool)
        prev_pos = np.arange(-1, len(data))
        next_pos = np.arange(1, len(data) + 2)
        prev_pos[offsets], next_pos[offsets[1:] - 1], next_pos[-1] = -1, -1, -1
        keys, ranks, merged_ids = self.merge_table
        no_merge = np.iinfo(np.int64).max

        def get_merge_priorities(positions: np.ndarray) -> np.ndarray:
            pair_keys = ids[positions] << 32 | ids[next_pos[positions]]
            indices = np.searchsorted(keys[:-1], pair_keys)
            return np.where(
                keys[indices] == pair_keys, ranks[indices] << 32 | positions, no_merge
            )

        rank_to_id = np.zeros(ranks.max() + 1, np.int64)
        rank_to_id[ranks] = merged_ids
        priorities = get_merge_priorities(np.arange(len(ids)))
        while priorities.min() < no_merge:
            best_merges = np.minimum.reduceat(priorities, offsets[:-1])
            best_merges = best_merges[best_merges < no_merge]
            left_pos = best_merges & 0xFFFFFFFF
            right_pos = next_pos[left_pos]
            ids[left_pos], is_active[right_pos], priorities[right_pos] = (
                rank_to_id[best_merges >> 32],
                False,
                no_merge,
            )
            next_pos[left_pos], prev_pos[next_pos[right_pos]] = (
                next_pos[right_pos],
                left_pos,
            )
            changed_pos = np.concatenate([prev_pos[left_pos], left_pos])
            priorities[changed_pos] = get_merge_priorities(changed_pos)
        return to_list_array(
            ids[:-1][is_active].astype(np.int32), lengths_to_offsets(is_active)[offsets]
        )

    def _merge_alone(self, word: bytes) -> list[int]:
        """Encode a single word in O(n log n) time using a heap of candidate merges."""
        if word in self.added_ids:
            return [self.added_ids[word]]
        merges = self.merges
        ids: list[int | None] = [None, *self.byte_ids[list(word)].tolist(), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            if merges.get((ids[pos], ids[next_pos[pos]])) != merge:
                continue
            ids[pos], ids[next_pos[pos]] = merge[1], None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos in (prev_pos[pos], pos):
                if merge := merges.get((ids[left_pos], ids[next_pos[left_pos]])):
                    heapq.heappush(heap, (merge, left_pos))
        return [token_id for token_id in ids if token_id is not None]

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        ).fill_null(b"")
        data, offsets = to_bytes_and_offsets(token_bytes)
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _word_start_mask(characters: Characters, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, with one extra entry at the end. Words never cross the sorted ``boundaries``."""
    is_space = characters.where(
        lambda chars: pc.match_substring_regex(chars, _WHITESPACE_PATTERN)
    )
    char_classes = _LETTER * characters.where(
        pc.utf8_is_alpha
    ) + _NUMBER * characters.where(pc.utf8_is_numeric)
    char_classes += _SPACE * is_space
    is_boundary = np.zeros(len(char_classes) + 1, bool)
    is_boundary[boundaries] = True

    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        characters.codes[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    for match in _CONTRACTION.finditer(characters.joined):
        start, end = match.span()
        if is_word_start[start] and not is_boundary[start + 1 : end].any():
            is_word_start[start + 1], is_word_start[end] = False, True
    return is_word_start


def _find_unsupported_settings(config: Mapping) -> list[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    checks = {
        "another model": model["type"] != "BPE",
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a normalizer": config["normalizer"],
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
    }
    for option in (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ):
        checks[option] = model.get(option)
    for option in ("single_word", "lstrip", "rstrip"):
        checks[option] = any(token[option] for token in config["added_tokens"])
    return [name for name, is_unsupported in checks.items() if is_unsupported]
