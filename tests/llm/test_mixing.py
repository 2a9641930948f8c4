import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from rangeledger.llm.corpus import read_table
from rangeledger.llm.mixing import MixtureConfig, mix_sources, mixture_report
from rangeledger.llm.mixture_plan import (
    allocate_capped_shares,
    sample_multinomial_batches,
    permute_indices,
)
from tests.llm.plain import compute_sampled_blocks, compute_mixture_targets
from tests.llm.support import assert_columns_preserved, make_corpus
from tests.support import rows_of

pytestmark = pytest.mark.concurrent

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SMALL_BLOCK_RECIPE = MixtureConfig(
    {"hot": 1, "cold": 2, None: 1}, scale=1.1, block_words=16, shard_blocks=20
)


def make_numbered_rows():
    """Build document rows skewed toward one source, with each word formatted as ``doc_id:position``."""
    rng = random.Random(0)
    texts = [
        " ".join(f"{doc_id}:{position}" for position in range(rng.randint(0, 90)))
        for doc_id in range(150)
    ]
    return list(
        zip(
            range(150),
            texts,
            rng.choices(["hot", "cold", None, "unwanted"], [4, 1, 1, 1], k=150),
        )
    )


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert allocate_capped_shares(
        np.array([5.0, 2, 1, 1]), np.array([10.0, 30, 99, 99]), 100
    ).tolist() == [10, 30, 30, 30]
    assert allocate_capped_shares(
        np.array([1.0, 0]), np.array([10.0, 99]), 100
    ).tolist() == [10, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_selects_a_permutation(size):
    permutations = [
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key << 40, np.uint64)
        )
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or np.mean(permutations[0] == permutations[1]) < 0.4


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    shard_counts = np.array(
        list(
            sample_multinomial_batches(
                np.array([30_000, 0, 70_050]), 100, np.random.default_rng(0)
            )
        )
    )
    assert shard_counts.sum(axis=0).tolist() == [30_000, 0, 70_050] and set(
        shard_counts[:-1].sum(axis=1)
    ) == {100}
    assert shard_counts[:-1, 0].var() == pytest.approx(100 * 0.3 * 0.7, rel=0.2)


def test_report_meets_every_target(session, sample_dir, sample_documents):
    rows = mixture_report(session, sample_dir).collect()
    word_counts = {
        row["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
        for row in sample_documents
    }
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(word_counts.items())
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(1.5 * sum(word_counts.values()))
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(rows_by_source))
    }
    words_per_weight = max(
        source_rows[0].target / weights[source]
        for source, source_rows in rows_by_source.items()
    )
    for source, source_rows in rows_by_source.items():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(
            min(words_per_weight * weights[source], 2 * source_rows[0].source_size)
        )
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)


def test_blocks_documents_and_usage_are_consistent(session):
    rows = make_numbered_rows()
    mixture = mix_sources(
        make_corpus(session, rows, DOCUMENT_SCHEMA), SMALL_BLOCK_RECIPE
    )
    blocks = mixture.blocks().collect()
    passages = mixture.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 2 and word_counts == Counter(
        word for row in passages for word in row.text.split()
    )
    assert all(
        row.text in rows[row.doc_id][1]
        and row.source == rows[row.doc_id][2] != "unwanted"
        for row in passages
    )
    sampled_words_per_doc = Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    )
    assert rows_of(mixture.usage(), "doc_id", "taken") == [
        (doc_id, sampled_words_per_doc[doc_id]) for doc_id in range(150)
    ]
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 20) for i in range(len(blocks))
    ]
    assert sum(len(block.words) != 16 for block in blocks) <= 5
    assert sorted(row.text for row in passages if row.source == "cold") == sorted(
        2 * [text for _, text, source in rows if source == "cold" and text]
    )


def test_blocks_match_reference_given_same_random_draws(session):
    rows = make_numbered_rows()
    mixture = mix_sources(
        make_corpus(session, rows, DOCUMENT_SCHEMA), SMALL_BLOCK_RECIPE
    )
    words_by_source = defaultdict(list)
    for _, doc_id in rows_of(mixture.packed, "offset", "key.doc_id"):
        words_by_source[rows[doc_id][2]] += rows[doc_id][1].split()
    sources = ["cold", "hot", "unwanted", None]
    plan = mixture.plan
    slots = [
        slot
        for bundle in range(plan.bundles)
        for shard in plan.slots(bundle)
        for slot in shard.to_pylist()
    ]
    draws = [
        (slot["shard"], slot["slot"], sources[slot["source_number"]], slot["block"])
        for slot in slots
    ]
    targets = compute_mixture_targets(
        {source: len(words_by_source[source]) for source in sources},
        SMALL_BLOCK_RECIPE.weights,
        scale=1.1,
        max_epochs=2,
    )
    assert rows_of(mixture.blocks()) == sorted(
        compute_sampled_blocks(words_by_source, targets, draws, block_words=16)
    )


def test_documents_follow_sampling_order_of_first_words(session):
    config = replace(SMALL_BLOCK_RECIPE, scale=0.6, max_epochs=1)
    mixture = mix_sources(
        make_corpus(session, make_numbered_rows(), DOCUMENT_SCHEMA), config
    )
    first_words = [row.text.split()[0] for row in mixture.documents().collect()]
    assert first_words == [
        word
        for *_, words in rows_of(mixture.blocks())
        for word in words
        if word in first_words
    ]


def test_texts_are_shuffled_only_for_splitting_and_ordering(session, sample_dir):
    mixed_df = mix_sources(read_table(session, sample_dir, "documents")).documents()
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cast(key" not in plan and "rangepartitioning" not in plan


def test_blocks_are_independent_of_input_order(session):
    forward_mixture, reversed_mixture = (
        mix_sources(
            make_corpus(session, make_numbered_rows()[::step], DOCUMENT_SCHEMA),
            SMALL_BLOCK_RECIPE,
        )
        for step in (1, -1)
    )
    assert rows_of(forward_mixture.blocks()) == rows_of(reversed_mixture.blocks())


def test_edge_case_rows(session):
    long_text = "word\n" * 300_000
    rows = [
        (None, " a\xa0b\tc ", None),
        (1, None, "x"),
        (2, " ", "silent"),
        (3, "d", "x"),
        (3, "d", "x"),
    ]
    rows.append((4, long_text, ""))
    docs_df = make_corpus(session, rows, DOCUMENT_SCHEMA)
    mixture = mix_sources(docs_df, MixtureConfig(scale=2))
    assert rows_of(mixture.usage(), "doc_id", "size", "taken") == [
        *[(None, 2, 4), (1, 0, 0), (2, 0, 0)],
        *[(3, 1, 2), (3, 1, 2), (4, 300_000, 600_000)],
    ]
    assert (
        rows_of(mixture.documents(), "doc_id", "text", "source")
        == [rows[0]] * 2 + [rows[3]] * 4 + [rows[5]] * 2
    )
    assert_columns_preserved(mixture.documents(), docs_df)


def test_empty_input(session):
    mixture = mix_sources(make_corpus(session, [], DOCUMENT_SCHEMA))
    assert (
        mixture.usage().count()
        == mixture.blocks().count()
        == mixture.documents().count()
        == 0
    )
