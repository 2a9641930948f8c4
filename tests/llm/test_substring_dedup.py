import hashlib
import random
import re
from unittest.mock import patch

import numpy as np
import pytest

from rangeledger.llm import substring_dedup
from rangeledger.llm.arrays import lengths_to_offsets
from rangeledger.llm.substring_dedup import (
    remove_duplicate_substrings,
    repeated_passage_report,
)
from rangeledger.llm.suffix_sort import (
    find_duplicate_suffixes,
    split_runs_by_leading_digit,
)
from tests.llm.support import make_corpus, prose
from tests.support import rows_of

pytestmark = pytest.mark.concurrent


def brute_force_dedup(texts, window):
    """Yield the removed spans and remaining bytes for each text, in input order."""
    seen = set()
    for data in (text.encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def test_report_matches_brute_force(session, sample_dir, sample_documents):
    texts = dict(sorted((row["doc_id"], row["text"]) for row in sample_documents))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), (spans, deduplicated) in zip(
            texts.items(), brute_force_dedup(texts.values(), 100)
        )
    ]
    assert rows_of(repeated_passage_report(session, sample_dir)) == expected


@pytest.mark.parametrize(
    ("window", "group_pieces"), [(1, 1000), (12, 1000), (12, 1), (100, 1000), (100, 2)]
)
def test_overlapping_and_periodic_duplicates_match_brute_force(
    session, window, group_pieces
):
    rng = random.Random(window)
    parts = [
        prose(rng, 40),
        prose(rng, 10),
        "a" * 130,
        "añ漢" * 40,
        "".join(rng.choices("ab", k=400)),
    ]
    texts = [
        "".join(part[rng.randrange(30) :] for part in rng.choices(parts, k=n % 5))
        for n in range(60)
    ]
    result_df = remove_duplicate_substrings(
        make_corpus(session, enumerate(texts)), window, group_pieces
    )
    assert [row[1:] for row in rows_of(result_df, "doc_id", "removed", "kept")] == list(
        brute_force_dedup(texts, window)
    )


def test_splits_skewed_group_too_large_for_one_task(spark):
    rng = random.Random(5)
    session = spark.newSession()
    max_group_sizes = []
    shared_text = prose(rng, 30)[:96]
    texts = [f"{prose(rng, 1)}{shared_text}{prose(rng, 1)}" for _ in range(1200)]

    def split_spy(segments_df, *args, original_split=substring_dedup._split_crowded):
        split_df = original_split(segments_df, *args)
        if segments_df.sparkSession is session:
            max_group_sizes.append(
                [
                    max(rows_of(df.groupBy("digit").count(), "count"))[0]
                    for df in (segments_df, split_df)
                ]
            )
        return split_df

    with patch.object(substring_dedup, "_split_crowded", split_spy):
        result_df = remove_duplicate_substrings(make_corpus(session, enumerate(texts)))
    assert [row[1:] for row in rows_of(result_df, "doc_id", "removed", "kept")] == list(
        brute_force_dedup(texts, 100)
    )
    size_before, size_after = max_group_sizes[-1]
    assert size_before > 1000 and size_after <= 256


def test_runs_cover_each_window_once_regardless_of_text_offset():
    data = np.random.default_rng(0).integers(0, 256, 100_000, np.uint8)
    runs = split_runs_by_leading_digit(
        np.concatenate([data, data[:7], data]),
        lengths_to_offsets([len(data), 7, len(data)]),
        100,
        33,
    )
    original_runs, duplicate_runs = (
        np.stack(runs[1:])[:, runs.text == text_index] for text_index in (0, 2)
    )
    assert np.array_equal(original_runs, duplicate_runs) and 1 not in runs.text
    assert np.array_equal(
        lengths_to_offsets(original_runs[1]), [*original_runs[0], len(data) - 99]
    )
    assert original_runs.shape[1] < len(data) / 30


def test_suffix_sort_compares_exactly_depth_bytes():
    data = np.frombuffer(b"0123456789abX0123456789abY0123456789acZ", np.uint8)
    actual = [
        find_duplicate_suffixes(
            data, np.array([0, 13, 26]), np.zeros(3), depth
        ).tolist()
        for depth in (11, 12, 13)
    ]
    assert actual == [[13, 26], [13], []]


def test_handles_edge_case_rows(session):
    passage = prose(random.Random(1), 50)[:120]
    long_text = prose(random.Random(2), 300_000)
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, passage[:99]),
        (4, passage[:100]),
        (5, long_text),
        (5, long_text),
    ]
    rows += [
        (6, long_text[-60:]),
        (7, long_text[:60]),
        (8, long_text[-60:] + long_text[:60]),
        (9, "#" + long_text),
        (10, "z" * 300_000),
    ]
    result_df = remove_duplicate_substrings(make_corpus(session, rows)).selectExpr(
        "doc_id", "n_bytes", "length(kept)"
    )
    assert rows_of(result_df) == [
        *[
            (None, 120, 120),
            (1, 0, 0),
            (2, 0, 0),
            (3, 99, 99),
            (4, 100, 0),
            *[(5, len(long_text), len(long_text))] * 2,
        ],
        *[
            (6, 60, 60),
            (7, 60, 60),
            (8, 120, 120),
            (9, len(long_text) + 1, 1),
            (10, 300_000, 1),
        ],
    ]


def test_empty_input(session):
    assert remove_duplicate_substrings(make_corpus(session, [])).count() == 0
