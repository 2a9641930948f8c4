import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rangeledger.llm.quality import (
    Gaussian,
    document_statistics,
    drop_low_quality,
    fit_and_filter,
    fit_quality_model,
    quality_report,
    text_statistics_column,
)
from rangeledger.llm.text_statistics import text_statistics
from tests.llm.plain import prose_statistics, compute_quality_scores
from tests.llm.support import assert_columns_preserved, make_corpus, random_words, prose
from tests.support import make_df, rows_of

pytestmark = pytest.mark.concurrent

LABEL_SCHEMA = "doc_id long, quality int"


def make_labelled_texts(seed):
    """Generate clean prose at even indices and deliberately corrupted text at odd indices."""
    rng = random.Random(seed)
    corruptions = [
        lambda words: "### ".join(words),
        lambda words: " ".join(words).upper(),
        lambda words: f"{words[0]} " * 60,
    ]
    return [
        corruptions[n % 3](random_words(rng, 60)) if n % 2 else prose(rng, 5 + 2 * n)
        for n in range(90)
    ]


def test_classifies_held_out_documents_accurately(session, data_root):
    data_dir = data_root / "sf0.1"
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
    }
    rows = quality_report(session, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for quality in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert np.mean([row.predicted == quality for row in held_out_rows]) > 0.97


def test_report_matches_reference(session, sample_dir, sample_documents):
    labels = pq.read_table(Path(sample_dir) / "labels.parquet").to_pylist()
    train_labels = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5
    }
    expected = compute_quality_scores(
        {row["doc_id"]: row["text"] for row in sample_documents}, train_labels
    )
    actual = {
        row.doc_id: row.score for row in quality_report(session, sample_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-7)


def test_statistics_match_reference():
    texts = [
        "",
        " \n",
        "a A a a_a",
        "Ünï «çödé» 漢字、12 ½ %%",
        "x" * 16 + " b c d b c d?",
        *make_labelled_texts(3),
    ]
    assert np.allclose(
        text_statistics(pa.array(texts)), list(map(prose_statistics, texts))
    )


def test_fit_and_filter_matches_reference(session):
    texts = dict(enumerate([*make_labelled_texts(1), None, ""]))
    labels = {doc_id: 1 - doc_id % 2 for doc_id in range(60)}
    docs_df = make_corpus(
        session, [*texts.items(), (None, texts[80]), (None, texts[80])]
    )
    filtered_df = fit_and_filter(
        docs_df, make_df(session, LABEL_SCHEMA, labels.items())
    )
    expected_ids = [
        (doc_id,)
        for doc_id, score in compute_quality_scores(texts, labels).items()
        if score >= 0.3
    ]
    assert (
        rows_of(filtered_df, "doc_id") == [(None,), (None,), *expected_ids]
        and 40 < len(expected_ids) < 50
    )
    assert_columns_preserved(filtered_df, docs_df)


def test_held_out_labels_do_not_leak_into_training(session, sample_dir, tmp_path):
    labels = pq.read_table(Path(sample_dir) / "labels.parquet").to_pylist()
    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir) / "documents.parquet")
    scores = [
        rows_of(quality_report(session, data_dir), "doc_id", "score")
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert np.allclose(*np.array(scores, float), atol=1e-9)


def test_log_density_matches_closed_form():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5, 3))
    covariance = np.cov(rng.normal(size=(3, 20)))
    expected = (
        -np.linalg.slogdet(covariance)[1] / 2
        - np.diag(points @ np.linalg.inv(covariance) @ points.T) / 2
    )
    assert np.allclose(
        Gaussian(0, np.zeros(3), np.linalg.cholesky(covariance)).log_density(points),
        expected,
    )


def test_fitted_class_mean_and_covariance_match_numpy(session):
    texts = make_labelled_texts(1)
    labels_df = make_df(
        session, LABEL_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in range(90)]
    )
    model = fit_quality_model(
        document_statistics(make_corpus(session, enumerate(texts))),
        labels_df,
        pooling=0,
        shrinkage=0,
    )
    good_stats = text_statistics(pa.array(texts[::2]))
    assert np.allclose(model.good.mean, good_stats.mean(axis=0))
    assert np.allclose(
        model.good.factor @ model.good.factor.T,
        np.cov(good_stats.T, bias=True),
        atol=2e-5,
    )


def test_statistics_are_independent_of_batching():
    texts = ["a a", "a a a a", "", "a", "Ünï çödé 漢字 12 %%"]
    assert np.array_equal(
        text_statistics(pa.array(texts)),
        [text_statistics(pa.array([text]))[0] for text in texts],
    )


def test_handles_edge_case_rows_and_invalid_labels(session):
    invalid_labels = [(None, 1), (0, None), (1, 1), (2, 7), (500, 0)]
    labels_df = make_df(
        session,
        LABEL_SCHEMA,
        [*((doc_id, 1 - doc_id % 2) for doc_id in range(90)), *invalid_labels],
    )
    stats_df = document_statistics(
        make_corpus(session, [*enumerate(make_labelled_texts(1)), (None, None)])
    )
    model = fit_quality_model(stats_df, labels_df)
    good_text, bad_text = make_labelled_texts(2)[:2]
    docs_df = make_corpus(
        session,
        [
            (1, good_text),
            (1, good_text),
            (None, good_text),
            (2, bad_text),
            (3, good_text + " SPAM ###" * 200_000),
        ],
    )
    assert rows_of(drop_low_quality(docs_df, model), "doc_id") == [(None,), (1,), (1,)]
    assert_columns_preserved(drop_low_quality(docs_df, model), docs_df)
    no_words_df = make_corpus(session, enumerate([None, "", " \n\t", "..."]))
    assert (
        rows_of(no_words_df.select(model.score(text_statistics_column()) == 0))
        == [(True,)] * 4
    )
    assert drop_low_quality(make_corpus(session, []), model).count() == 0


def test_empty_input(session, tmp_path):
    make_corpus(session, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(session, LABEL_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert quality_report(session, str(tmp_path)).count() == 0


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_texts_with_words_fall_back_to_prior_when_a_class_is_missing(
    session, labels, expected
):
    stats_df = document_statistics(
        make_corpus(session, [(0, "a"), (1, "b")] if labels else [])
    )
    model = fit_quality_model(stats_df, make_df(session, LABEL_SCHEMA, labels))
    scores = model.probability(text_statistics(pa.array(["", "a", "ANY $$$ thing"])))
    assert np.allclose(scores, [0, expected, expected])
