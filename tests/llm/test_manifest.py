"""The modified rows in this module are synthetic."""

from collections import Counter

import pytest

from rangeledger.llm.manifest import (
    FIELDS,
    audit_corpus,
    build_manifest,
    corpus_roots,
    inclusion_proofs,
    compute_root_from_proof,
)
from rangeledger.llm.midstate_tree import MidstateTree, fold
from tests.llm.plain import digest, merkle_fold, merkle_leaf, compute_merkle_proofs
from tests.llm.support import make_corpus
from tests.support import to_multiset, make_df, rows_of

pytestmark = pytest.mark.concurrent

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_source_rows(**row_counts):
    return [
        (doc_id, source, "en", doc_id, f"text {doc_id}")
        for source, count in row_counts.items()
        for doc_id in range(count, 0, -1)
    ]


def assert_proofs(session, rows, arity=3, **manifest_options):
    proofs_df = inclusion_proofs(
        build_manifest(
            make_corpus(session, rows, DOCUMENT_SCHEMA), arity=arity, **manifest_options
        )
    )
    assert to_multiset(
        proofs_df.withColumn("proven", compute_root_from_proof("leaf", "proof"))
    ) == Counter(
        (row[0], leaf, row[1], subroot, root, proof, root, root)
        for row, leaf, subroot, root, proof in compute_merkle_proofs(rows, arity)
    )


def test_manifest_matches_hand_computed_example(session):
    rows = [(doc_id, "a", None, 1, "é") for doc_id in (9, 10, 11, 12)] + [
        (1, "b", "en", 0, "")
    ]
    leaf_a1, leaf_a2, leaf_a3, leaf_a4 = (
        digest(f"{len(str(doc_id))}:{doc_id}1:a-1:12:é") for doc_id in (9, 10, 11, 12)
    )
    leaf_b = digest("1:11:b2:en1:00:")
    subroot = digest(digest(leaf_a1, leaf_a2, leaf_a3), digest(leaf_a4))
    proofs_df = inclusion_proofs(
        build_manifest(make_corpus(session, rows, DOCUMENT_SCHEMA))
    ).where("doc_id IN (1, 12)")
    assert rows_of(proofs_df, "doc_id", "subroot", "root", "proof") == [
        (1, leaf_b, digest(subroot, leaf_b), ((subroot, ""),)),
        (
            12,
            subroot,
            digest(subroot, leaf_b),
            (("", ""), (digest(leaf_a1, leaf_a2, leaf_a3), ""), ("", leaf_b)),
        ),
    ]


def test_sample_corpus_roots_match_reference(session, sample_dir, sample_documents):
    proofs = compute_merkle_proofs(
        tuple(row[field] for field in FIELDS) for row in sample_documents
    )
    source_counts = Counter(
        (row[1], subroot, root) for row, _, subroot, root, _ in proofs
    )
    assert rows_of(corpus_roots(session, sample_dir)) == sorted(
        (key[0], count, *key[1:]) for key, count in source_counts.items()
    )


@pytest.mark.parametrize(("arity", "tile_levels"), [(3, 1), (3, 2), (3, 5), (2, 3)])
def test_proofs_match_reference_across_tree_sizes_and_tile_levels(
    session, arity, tile_levels
):
    row_counts = {
        f"s{count}": count for count in (*range(1, 30), 81, 82, 243, 244, 500)
    }
    assert_proofs(
        session, make_source_rows(**row_counts), arity, tile_levels=tile_levels
    )


def test_edge_case_rows(session):
    rows = [
        (None,) * 5,
        (None,) * 5,
        (-3, None, "", 0, ""),
        (1, "", None, None, "x" * 3_000_000),
    ]
    rows += [
        (2, source, "en", 1, text)
        for source in ("Z", "a", "\uffff", "🙂")
        for text in ("b", "a", None)
    ]
    assert_proofs(session, rows + [(7, "a", "en", 4, "same")] * 100, tile_levels=2)


def test_single_row_leaf_hash_is_the_root(session):
    assert_proofs(session, make_source_rows(a=1))


def test_replacing_leaf_yields_root_of_updated_corpus(session, tmp_path):
    rows = make_source_rows(a=40, b=3)
    updated_row = (17, "a", "en", 17, "altered")
    build_manifest(
        make_corpus(session, rows, DOCUMENT_SCHEMA), tile_levels=2
    ).write.parquet(str(tmp_path / "manifest"))
    pairs = [
        (merkle_leaf(rows[23]), merkle_leaf(updated_row)),
        (merkle_leaf(rows[0]), None),
        ("unknown", "other"),
    ]
    replacements_df = make_df(session, "leaf string, replacement string", pairs)
    proofs_df = inclusion_proofs(
        session.read.parquet(str(tmp_path / "manifest")), replacements_df
    )
    new_root = next(compute_merkle_proofs([*rows[:23], updated_row, *rows[24:]]))[3]
    assert rows_of(proofs_df.where("folded_root != root"), "doc_id", "folded_root") == [
        (17, new_root)
    ]
    assert proofs_df.count() == len(rows)


def test_fold_does_not_read_left_siblings():
    leaves = [digest(str(i)) for i in range(8)]
    upper_path = [(leaves[0].encode(), leaves[1].encode())]
    tree = MidstateTree([leaf.encode() for leaf in leaves], 3, 2, upper_path)
    for leaf_index in (*range(8), 0):
        path = tree.path(leaf_index)
        expected = merkle_fold(
            digest("new"), [(slot.left.decode(), slot.right.decode()) for slot in path]
        )
        assert (
            fold(
                digest("new").encode(), [slot._replace(left=None) for slot in path]
            ).decode()
            == expected
        )


def test_audit_reports_added_missing_and_altered_rows(session):
    rows = make_source_rows(a=6)[::-1]
    manifest_df = build_manifest(make_corpus(session, rows, DOCUMENT_SCHEMA))
    updated_rows = [
        (2, "a", "de", 2, "text 2"),
        *rows[2:],
        rows[5],
        (None, "a", "en", 0, ""),
    ]
    assert audit_corpus(
        manifest_df, make_corpus(session, rows, DOCUMENT_SCHEMA)
    ).isEmpty()
    findings = rows_of(
        audit_corpus(manifest_df, make_corpus(session, updated_rows, DOCUMENT_SCHEMA))
    )
    assert findings == [(None, "added"), (1, "missing"), (2, "altered"), (6, "added")]


def test_empty_input(session):
    assert (
        inclusion_proofs(
            build_manifest(make_corpus(session, [], DOCUMENT_SCHEMA))
        ).count()
        == 0
    )
