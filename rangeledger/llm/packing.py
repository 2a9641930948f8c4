"""Pack documents into training sequences using bounded-space online best fit (Csirik and Johnson 2001).

A document is split only if it is longer than a sequence (Ding et al., "Fewer truncations improve language
modeling", 2024). The pieces are hash-partitioned into groups of bounded size (the ``lane`` column), which Spark packs
in parallel. Each group processes its pieces one at a time and keeps a fixed number of bins open. Pieces arrive in
*runs* sorted by descending length, so the short pieces of a run fill the bins opened by its long ones.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.llm.arrays import (
    to_binary_array,
    concat_lists,
    lengths_to_offsets,
    iter_batch_chunks,
    iter_text_chunks,
    expand_ranges,
)
from rangeledger.llm.byte_bpe import ByteBpe
from rangeledger.llm.corpus import read_table, valid_utf8_text, staged
from rangeledger.llm.tokenization import Vocabulary

SEQUENCE_TOKENS = 2048
MAX_OPEN_BINS = 512
EOS_TOKEN_ID = 0

# On prose, these values leave under 0.1% of capacity unused. They affect only the layout, not the pieces.
PIECES_PER_RUN = 2048
RUNS_PER_GROUP = 4

_CHUNK_BYTES = 1 << 22
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class OpenBins:
    """Tracks up to ``max_bins`` open bins. Bit ``n`` of the bitset is set if a bin has remaining capacity ``n``."""

    def __init__(self, capacity: int, max_bins: int):
        self._capacity = capacity
        self._vacancies = max_bins
        self._bitset = 0
        self._by_room: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, item_id: int, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, and return the bin id and the item's offset within it.

        If no bin fits, open a new one with the item's id, first closing the fullest bin if the limit is reached.
        """
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._remove(free_space)
        else:
            bin_id, free_space = item_id, self._capacity
            if not self._vacancies:
                self._remove(_lowest_set_bit(self._bitset))
        if free_space > length:
            self._add(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _add(self, bin_id: int, free_space: int) -> None:
        self._by_room[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self._vacancies -= 1

    def _remove(self, free_space: int) -> int:
        if len(self._by_room[free_space]) == 1:
            self._bitset ^= 1 << free_space
        self._vacancies += 1
        return self._by_room[free_space].pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into ``capacity``-token pieces; the first may be shorter.

    Each piece has a ``doc_id``, a zero-based ``piece`` index, a ``start`` and ``length`` in tokens, and its ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only ``eos_id``. Rows are
    split independently, regardless of ids or duplicates. Other columns are ignored. Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches, "text", _CHUNK_BYTES):
            ids, doc_lengths = _encode(batch["text"], vocabulary.bpe, eos_id)
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = expand_ranges(np.zeros_like(n_pieces), n_pieces)
            end = doc_lengths[doc_idx] - capacity * (n_pieces[doc_idx] - 1 - piece_idx)
            length = np.minimum(end, capacity)
            columns = {
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
            }
            packed_ids = to_binary_array(ids, ids.itemsize * lengths_to_offsets(length))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(doc_idx), **columns, "ids": packed_ids}
            )

    return docs.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    ).mapInArrow(split_batches, _PIECE_SCHEMA)


def _encode(
    texts: pa.Array, bpe: ByteBpe, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat token ids, with ``eos_id`` after each text, and the token count of each text.

    BPE merges run only once per distinct word.
    """
    words, offsets = zip(*map(bpe.split, iter_text_chunks(texts)))
    words = pa.concat_arrays(words).dictionary_encode()
    word_counts = np.concatenate(list(map(np.diff, offsets)))
    ids = concat_lists(
        bpe.merge(words.dictionary).take(words.indices), lengths_to_offsets(word_counts)
    )
    token_offsets = ids.offsets.to_numpy().astype(np.int64)
    return (
        np.insert(ids.values.to_numpy().astype("<u4"), token_offsets[1:], eos_id),
        np.diff(token_offsets) + 1,
    )


def bin_pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, max_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` within it, based only on its ``length``.

    Existing columns with those two names are replaced and all others are preserved. Duplicate rows are placed
    separately, and empty input gives empty output. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``. As with any online packing, the layout depends on input order, so the input is materialized first
    to make task retries deterministic.
    """
    if max_bins < 1:
        raise ValueError(f"At least one bin must be open, not {max_bins}")
    item_columns = [
        F.monotonically_increasing_id().alias("item"),
        F.col("length").cast("long"),
    ]
    items = staged(pieces.select(*item_columns, F.struct("*").alias("row")))
    is_short = f"length < {int(capacity)}"
    invalid_count_expr = f"count_if((length BETWEEN 1 AND {int(capacity)}) IS NOT TRUE)"
    n_short, n_invalid = items.selectExpr(
        f"count_if({is_short})", invalid_count_expr
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, bins = None, None
        for batch in batches:
            placements = []
            for group, item_id, length in zip(
                *(
                    batch[name].to_numpy().tolist()
                    for name in ("lane", "item", "length")
                )
            ):
                if group != current_group:
                    current_group = group
                    bins = OpenBins(capacity, max_bins)
                placements.append(bins.place(item_id, length))
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {"item": batch["item"], "sequence_id": bin_ids, "offset": offsets}
            )

    run = f"pmod(xxhash64(item), {max(math.ceil(n_short / PIECES_PER_RUN), 1)})"
    to_pack = items.where(is_short).selectExpr(
        "item", "length", f"{run} AS run", f"{run} div {RUNS_PER_GROUP} AS lane"
    )
    to_pack = to_pack.repartition("lane").sortWithinPartitions(
        "run", F.desc("length"), "item"
    )
    packed = items.where(is_short).join(
        to_pack.mapInArrow(pack, "item long, sequence_id long, offset long"), "item"
    )
    full_length = items.where(f"NOT {is_short}").selectExpr(
        "*", "item AS sequence_id", "0L AS offset"
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return packed.unionByName(full_length).select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one unpadded training row per ``sequence_id``.

    ``ids`` is encoded as in :func:`tokenize_and_split`. ``segments`` lists the ``offset``, ``length``, ``doc_id`` and
    ``piece`` of each piece in order, from which attention masks and position ids can be derived.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
    )


def packing_report(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and report each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), Vocabulary(spark, vocabulary_path)
    )
    return bin_pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
