import hashlib
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from rangeledger.llm.corpus import read_table, staged
from tests.llm.support import make_corpus, prose
from tests.support import make_df, rows_of

pytestmark = pytest.mark.concurrent

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline(spark, rows, data_dir, labels=()):
    make_corpus(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return run(spark.newSession(), str(data_dir))


def test_each_stage_produces_expected_output(spark, sample_dir, sample_documents):
    session, stage_outputs = spark.newSession(), []
    docs_df = read_table(session, sample_dir, "documents")
    input_dtypes = docs_df.dtypes
    for _, stage in STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = staged(stage(session, docs_df, sample_dir))
        stage_outputs.append(
            docs_df.orderBy("_metadata.file_name", "_metadata.row_index").collect()
        )
    filtered, exact_deduped, near_deduped, mixed, encoded = stage_outputs

    labels = pq.read_table(Path(sample_dir) / "labels.parquet").to_pylist()
    retained_ids = {row.doc_id for row in filtered}
    assert sum(
        (row["doc_id"] in retained_ids) == row["quality"] for row in labels
    ) > 0.98 * len(labels)
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    assert set(near_deduped) < set(exact_deduped) < set(filtered) and len(
        near_deduped
    ) > 0.95 * len(exact_deduped)
    texts = {row.doc_id: row.text for row in near_deduped}
    assert all(
        row.text in texts[row.doc_id] and row.n_chars == len(row.text) for row in mixed
    )
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=10)
    assert len({row.place for row in encoded}) == len(encoded)
    assert [
        (row.doc_id, row.source, row.decoded_sha256)
        for row in sorted(encoded, key=lambda row: row.place)
    ] == [
        (row.doc_id, row.source, hashlib.sha256(row.text.encode()).hexdigest())
        for row in mixed
    ]


def test_edge_case_rows(spark, tmp_path):
    text = prose(random.Random(1), 50_000)
    other_text = prose(random.Random(2), 50_000)
    rows = [
        (None, other_text, None, None, None),
        (1, None, "en", "a", 0),
        (2, "", "en", "a", 0),
    ]
    result_df = run_pipeline(
        spark,
        [*rows, *[(3, text, "en", "a", 1)] * 2, (4, text + " More.", "en", "a", 1)],
        tmp_path,
    )
    assert rows_of(result_df, "doc_id") == [(None,), (3,), (3,)]


def test_edge_case_rows_with_labels(spark, tmp_path):
    rng = random.Random(3)
    # Intentionally corrupt the texts at odd indices.
    texts = [
        prose(rng, 80 + i).replace(" ", " ### " if i % 2 else " ") for i in range(44)
    ]
    rows = [
        *enumerate(texts[:42]),
        (40, texts[40]),
        (None, texts[42]),
        (None, texts[43]),
        (50, None),
        (51, "..."),
    ]
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(40)),
        (None, 1),
        (50, 1),
        (41, None),
    ]
    result_df = run_pipeline(
        spark, [(*row, "en", "a", None) for row in rows], tmp_path, labels
    )
    assert set(rows_of(result_df, "doc_id")) == {
        (None,),
        *((doc_id,) for doc_id in range(0, 42, 2)),
    }


def test_empty_input(spark, tmp_path):
    assert run_pipeline(spark, [], tmp_path).count() == 0
