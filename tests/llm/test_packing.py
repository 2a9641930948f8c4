import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from rangeledger.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    packing_report,
    bin_pack_pieces,
)
from rangeledger.llm.tokenization import Vocabulary
from tests.llm.support import CONFLICTING_COLUMNS, make_corpus, prose
from tests.support import make_df

pytestmark = pytest.mark.concurrent


def reference_chunks(tokenizer, doc_id, text, capacity):
    token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    end_offsets = range(len(token_ids), 0, -capacity)[::-1]
    for chunk_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
        yield doc_id, chunk_index, start, end - start, struct.pack(
            f"<{end - start}I", *token_ids[start:end]
        )


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_report_matches_reference_token_ids_with_near_optimal_packing(
    session, sample_dir, sample_documents, library
):
    rows = packing_report(session, sample_dir).collect()
    chunks = [
        chunk
        for row in sample_documents
        for chunk in reference_chunks(library, row["doc_id"], row["text"], 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    assert (
        validate_and_count_sequences(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )


@pytest.mark.parametrize("limit", [1, 2, 5, 1000])
def test_bin_selection_matches_brute_force_best_fit(limit):
    rng, bins, loads = random.Random(limit), OpenBins(20, limit), []
    for item in range(3000):
        length = rng.randint(1, 20)
        load = max((load for load in loads if load + length <= 20), default=0)
        if load or len(loads) == limit:
            loads.remove(load or max(loads))
        loads += [load + length] if load + length < 20 else []
        assert bins.place(item, length)[1] == load


def test_closes_fullest_bin_first():
    bins = OpenBins(10, 2)
    placements = [
        bins.place(item, length) for item, length in enumerate([6, 8, 7, 2, 4, 1])
    ]
    assert placements == [(0, 0), (1, 0), (2, 0), (2, 7), (0, 6), (2, 9)]


def test_parallel_packing_stays_efficient_with_many_duplicate_rows(session):
    lengths_df = session.range(0, 60_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 77, 1 + pmod(hash(id), 512)) length"
    )
    rows = bin_pack_pieces(lengths_df, capacity=512).collect()
    assert Counter(row.length for row in rows) == Counter(
        row.length for row in lengths_df.collect()
    )
    unbounded_bins = OpenBins(512, len(rows))
    descending_lengths = sorted((row.length for row in rows), reverse=True)
    offline_bin_ids = {
        unbounded_bins.place(item, length)[0]
        for item, length in enumerate(descending_lengths)
    }
    assert validate_and_count_sequences(rows, 512) <= 1.01 * len(offline_bin_ids)


def test_edge_case_rows_round_trip_through_packing(session, library):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a<|endoftext|>"),
        (3, "a<|endoftext|>"),
    ]
    rows += [
        (4, " a" * 15),
        (5, " a" * 16),
        (6, " a" * 31),
        (7, prose(random.Random(0), 30_000)),
    ]
    packed_df = bin_pack_pieces(
        tokenize_and_split(
            make_corpus(session, rows), Vocabulary(session), capacity=16
        ),
        capacity=16,
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        assert len(sequence.ids) == 4 * sequence.n_tokens <= 64
        for offset, length, doc_id, chunk_index in sequence.segments:
            actual[
                doc_id,
                chunk_index,
                bytes(sequence.ids[4 * offset : 4 * (offset + length)]),
            ] += 1
    assert actual == Counter(
        (*chunk[:2], chunk[4])
        for row in rows
        for chunk in reference_chunks(library, *row, 16)
    )


def test_preserves_extra_columns(session):
    chunks_df = make_corpus(session, [(1, 3), (2, 5)], "doc_id long, tokens int").drop(
        "length"
    )
    packed_rows = bin_pack_pieces(
        chunks_df.withColumnRenamed("tokens", "length"), capacity=8
    ).collect()
    assert sorted(row.offset for row in packed_rows) == [0, 5]
    assert all(
        packed_rows[0][name] == f"my {name}"
        for name in {*CONFLICTING_COLUMNS, "a.b"} - {"length", "offset"}
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(session, length):
    with pytest.raises(ValueError, match="1 pieces"):
        bin_pack_pieces(make_df(session, "length long", [(1,), (length,)]), capacity=8)


def test_empty_input(session):
    assert (
        assemble_sequences(
            bin_pack_pieces(
                tokenize_and_split(make_corpus(session, []), Vocabulary(session))
            )
        ).count()
        == 0
    )
