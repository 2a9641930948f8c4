"""Exact substring deduplication (Lee et al. 2022) using a depth-limited radix sort of all suffixes in the corpus.

Spark's shuffle performs the most significant passes and tasks perform the rest. See :mod:`.suffix_sort` for terminology.

1. Group runs by leading digit, without their bytes. Most runs have a unique digit and so contain no duplicates.
2. Extract the bytes (*pieces*) of the remaining runs, and deduplicate them before the shuffle, keeping the earliest.
3. Split oversized groups by additional digits, the last of which covers the whole window.
4. Sort each group by its bytes within a task. Keep the first occurrence of each window and mark the rest as duplicates.

Hashes only select candidates for comparison. Every duplicate is verified against the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin_briefly
from rangeledger.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    find_maximal_runs,
    lengths_to_offsets,
    iter_batch_chunks,
    expand_ranges,
)
from rangeledger.llm.corpus import (
    KEY_TYPE,
    document_key,
    read_table,
    get_shuffle_partitions,
    staged,
    text_or_empty,
)
from rangeledger.llm.suffix_sort import (
    MAX_DEPTH,
    find_duplicate_suffixes,
    split_runs_by_leading_digit,
)
from rangeledger.operators.lookups import lookup_join, union_by_name

WINDOW_BYTES = 100
PIECES_PER_GROUP = 50_000

_RUN_SCHEMA = f"key {KEY_TYPE}, start long, count long"
_PIECE_SCHEMA = f"key {KEY_TYPE}, start long, digit long, piece binary"
_SPANS_TYPE = "array<struct<start long, end long>>"
_COMBINED_BYTES = 1 << 22
_PIECE_BATCH_SIZE = 1000
_SMALL_GROUP_PIECES = 256

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by id (nulls first), then by offset. Duplicates are detected in the original input,
    may overlap and never span documents. Each output row has ``doc_id``, ``n_bytes``, the maximal ``removed``
    spans (``start`` inclusive, ``end`` exclusive) and the ``kept`` bytes. Removal may split a multibyte character.

    Null text is treated as empty, and texts shorter than the window are unchanged. Different texts with the same
    id are ordered by hash. Rows with the same id and text count as one document and get the same result.
    Empty input produces empty output. Groups with more pieces than ``group_pieces`` or half the mean per task
    are split, which does not affect the result.
    """
    if not 1 <= window <= MAX_DEPTH:
        raise ValueError(f"The window must have 1 to {MAX_DEPTH} bytes, not {window}")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    first_gram, *remaining_grams = sorted(
        {max(window // 3, 1), max(window * 5 // 6, 1), window}
    )

    shared_runs = _find_shared_runs(texts, window, first_gram)
    pieces = texts.join(shared_runs, "key").mapInArrow(
        partial(_extract_pieces, window=window, gram=first_gram), _PIECE_SCHEMA
    )
    pieces = _keep_first_occurrences(pieces)
    skew_threshold = max(
        pieces.count() // (2 * get_shuffle_partitions(pieces)), _SMALL_GROUP_PIECES
    )
    groups = _split_crowded(
        pieces, window, remaining_grams, min(group_pieces, skew_threshold)
    )
    sorted_pieces = groups.repartition("digit").sortWithinPartitions(
        "digit", "key", "start"
    )
    first_occurrences = sorted_pieces.mapInArrow(
        partial(_find_first_window_occurrences, window=window), _RUN_SCHEMA
    )
    first_occurrences = first_occurrences.groupBy("key").agg(
        F.collect_list(F.struct("start", "count")).alias("firsts")
    )

    annotated_runs = shared_runs.join(first_occurrences, "key", "left")
    duplicate_spans = staged(
        annotated_runs.mapInArrow(
            partial(_find_duplicate_spans, window=window),
            f"key {KEY_TYPE}, removed {_SPANS_TYPE}",
        )
    )
    output_schema = f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    return texts.join(duplicate_spans, "key", "left").mapInArrow(
        _remove_spans, output_schema
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate text is removed from each document, with a SHA-256 digest of the remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _find_shared_runs(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return, for each document ``key``, the ``runs`` that share their leading digit with another run."""

    def extract_runs(batches: Batches) -> Batches:
        for batch in iter_batch_chunks(batches, "data", _COMBINED_BYTES):
            runs = split_runs_by_leading_digit(
                *to_bytes_and_offsets(batch["data"]), window, gram
            )
            _, first_indices, group_ids, group_sizes = np.unique(
                runs.digit, return_index=True, return_inverse=True, return_counts=True
            )
            # Digits repeated within a batch are already known to be shared. Salt all but one run per digit to avoid skew.
            salt = np.arange(1, len(group_ids) + 1, dtype=np.int32)
            salt[first_indices] = 0
            columns = [
                batch["key"].take(runs.text),
                runs.start,
                runs.count,
                runs.digit,
                salt,
                group_sizes[group_ids] > 1,
            ]
            yield pa.record_batch(
                columns, ["key", "start", "count", "digit", "salt", "met"]
            )

    # Salts depend on row order, so materialize them before using them as a shuffle key.
    with pin_briefly(
        texts.mapInArrow(
            extract_runs, f"{_RUN_SCHEMA}, digit long, salt int, met boolean"
        )
    ) as runs:
        runs_with_counts = runs.withColumn(
            "company", F.count("*").over(Window.partitionBy("digit", "salt"))
        )
        distinct_runs = F.collect_set(F.struct("start", "count"))
        return staged(
            runs_with_counts.where("met OR company > 1")
            .groupBy("key")
            .agg(distinct_runs.alias("runs"))
        )


def _run_boundaries(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs, with the row index in the high bits to separate documents."""
    starts = runs.flatten().field("start").to_numpy() + (
        runs.value_parent_indices().to_numpy() << 32
    )
    return starts, starts + runs.flatten().field("count").to_numpy()


def _extract_pieces(batches: Batches, window: int, gram: int) -> Batches:
    """Extract the bytes of each document's ``runs``, keeping the first occurrence of each piece per document."""

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, bytes]]:
        # Digits do not compress, so recomputing them is cheaper than shuffling them.
        runs = split_runs_by_leading_digit(
            *to_bytes_and_offsets(batch["data"]), window, gram
        )
        is_shared = np.isin(
            runs.start + (runs.text << 32), _run_boundaries(batch["runs"])[0]
        )
        texts, seen = batch["data"].to_pylist(), set()
        for row_index, start, count, digit in zip(
            *(column[is_shared].tolist() for column in runs)
        ):
            piece = texts[row_index][start : start + count + window - 1]
            if (row_index, piece) not in seen:
                seen.add((row_index, piece))
                yield row_index, start, digit, piece

    for batch in iter_batch_chunks(batches, "data"):
        pieces = iter_pieces(batch)
        while chunk := list(islice(pieces, 100 * _PIECE_BATCH_SIZE)):
            row_indices, *columns = map(pa.array, zip(*chunk))
            yield pa.record_batch(
                [batch["key"].take(row_indices), *columns],
                ["key", "start", "digit", "piece"],
            )


def _keep_first_occurrences(pieces: DataFrame) -> DataFrame:
    first_position = F.min(F.struct("key", "start")).alias("place")
    return staged(
        pieces.groupBy("digit", "piece")
        .agg(first_position)
        .select("place.*", "digit", "piece")
    )


def _split_crowded(
    pieces: DataFrame, window: int, grams: Sequence[int], group_pieces: int
) -> DataFrame:
    """Recursively split groups with more than ``group_pieces`` pieces by the next digit of their windows."""
    oversized_groups = (
        pieces.groupBy("digit").count().where(F.col("count") > group_pieces)
    )
    if not grams or oversized_groups.isEmpty():
        return pieces

    def split_by_next_digit(batches: Batches) -> Batches:
        for batch in iter_batch_chunks(batches, "piece", 100 * _PIECE_BATCH_SIZE):
            data, offsets = to_bytes_and_offsets(batch["piece"])
            runs = split_runs_by_leading_digit(data, offsets, window, grams[0])
            lengths = runs.count + window - 1
            piece_bytes = to_binary_array(
                data[expand_ranges(offsets[runs.text] + runs.start, lengths)],
                lengths_to_offsets(lengths),
            )
            columns = [
                batch["key"].take(runs.text),
                batch["start"].to_numpy()[runs.text] + runs.start,
                runs.digit,
                piece_bytes,
            ]
            yield pa.record_batch(columns, ["key", "start", "digit", "piece"])

    split_pieces = _keep_first_occurrences(
        lookup_join(pieces, oversized_groups, "digit", "left_semi").mapInArrow(
            split_by_next_digit, _PIECE_SCHEMA
        )
    )
    return union_by_name(
        lookup_join(pieces, oversized_groups, "digit", "left_anti"),
        _split_crowded(split_pieces, window, grams[1:], group_pieces),
    )


def _rebatch_by_group(batches: Batches) -> Batches:
    """Yield sorted pieces in small batches without splitting a group across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        digits = combined["digit"].to_numpy()
        boundaries = np.unique(np.searchsorted(digits, digits[::_PIECE_BATCH_SIZE]))
        yield from (combined[start:end] for start, end in pairwise(boundaries))
        pending = [combined[boundaries[-1] :]]
    yield from pending


def _find_first_window_occurrences(batches: Batches, window: int) -> Batches:
    """Yield runs of windows that have no earlier occurrence. Pieces must be sorted by digit and position."""
    for batch in _rebatch_by_group(batches):
        data, offsets = to_bytes_and_offsets(batch["piece"])
        window_counts = np.diff(offsets) - window + 1
        suffixes = expand_ranges(offsets[:-1], window_counts)
        group_ids = np.repeat(
            np.unique(batch["digit"].to_numpy(), return_inverse=True)[1], window_counts
        )
        is_first = np.zeros(len(data), bool)
        is_first[suffixes] = True
        is_first[find_duplicate_suffixes(data, suffixes, group_ids, window)] = False
        starts, ends = find_maximal_runs(is_first, offsets)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        columns = [
            batch["key"].take(row_indices),
            batch["start"].to_numpy()[row_indices] + starts - offsets[row_indices],
            ends - starts,
        ]
        yield pa.record_batch(columns, ["key", "start", "count"])


def _find_duplicate_spans(batches: Batches, window: int) -> Batches:
    """Yield the merged byte spans of windows that are in a document's shared ``runs`` but not in its ``firsts``."""
    for batch in batches:
        (run_starts, run_ends), (first_starts, first_ends) = _run_boundaries(
            batch["runs"]
        ), _run_boundaries(batch["firsts"])
        starts = np.sort(np.concatenate([run_starts, first_ends]))
        ends = np.sort(np.concatenate([run_ends, first_starts]))
        starts, ends = starts[starts < ends], ends[starts < ends] + window - 1
        has_gap = starts[1:] > ends[:-1]
        starts = np.concatenate([starts[:1], starts[1:][has_gap]])
        ends = np.concatenate([ends[:-1][has_gap], ends[-1:]])
        row_indices, n_spans = np.unique(starts >> 32, return_counts=True)
        spans = pa.StructArray.from_arrays(
            [starts % (1 << 32), ends % (1 << 32)], ["start", "end"]
        )
        yield pa.record_batch(
            [
                batch["key"].take(row_indices),
                to_list_array(spans, lengths_to_offsets(n_spans)),
            ],
            ["key", "removed"],
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in iter_batch_chunks(batches, "data"):
        removed_spans = batch["removed"].fill_null([])
        texts = batch["data"].to_pylist()
        deduplicated_texts = []
        for data, spans in zip(texts, removed_spans.to_pylist()):
            boundaries = [
                0,
                *(offset for span in spans for offset in (span["start"], span["end"])),
                len(data),
            ]
            deduplicated_texts.append(
                b"".join(
                    data[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
        columns = [
            batch["key"].field("doc_id"),
            pa.array(map(len, texts), pa.int64()),
            removed_spans,
            pa.array(deduplicated_texts),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])
