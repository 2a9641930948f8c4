import random

import pytest

from rangeledger.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from rangeledger.llm.licenses import license_report, scan_licenses
from tests.llm.plain import compute_license_spans
from tests.llm.support import make_corpus, run_reference_query, random_words, prose
from tests.support import assert_same_rows, rows_of

pytestmark = pytest.mark.concurrent


def collect_license_spans(session, texts, templates):
    rows = (
        scan_licenses(make_corpus(session, enumerate(texts)), templates)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.label, span.first_word, span.last_word, span.coverage)
            for span in row.spans
        ]
        for row in rows
    ]


def test_report_matches_reference_query_and_adds_labels(session, sample_dir):
    expected = run_reference_query("base_license_places", sample_dir, "documents")
    table = license_report(session, sample_dir).toArrow()
    assert_same_rows(table.select(expected.column_names), expected)
    for row in table.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert row["score"] == bool(row["labels"])
    assert {"cc-by-nc", "proprietary"} <= set(table["labels"].to_pylist())


def test_plan_uses_native_operators_and_single_file_scan(session, sample_dir):
    plan = (
        license_report(session, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )
    assert plan.count("FileScan") == 1


def test_detects_edited_notices_but_not_scrambled_ones(session):
    words = random_words(random.Random(0), 40)
    variants = [
        ["before", *words, "after"],
        [
            *words[:10],
            "two",
            "more",
            *words[10:20],
            *words[21:30],
            "other",
            *words[31:],
        ],
        [*words, *words],
        words[:29],
        [
            word
            for start in range(0, 40, 10)
            for word in (*words[start + 5 : start + 10], *words[start : start + 5])
        ],
        [*words[:20], *["far"] * 50, *words[20:]],
    ]
    assert collect_license_spans(
        session, map(" ".join, variants), [Template("own", " ".join(words))]
    ) == [
        *[
            [("own", 1, 40, 1)],
            [("own", 0, 40, 38 / 40)],
            [("own", 0, 39, 1), ("own", 40, 79, 1)],
        ],
        *[[], [], []],
    ]


def test_spans_match_reference_for_randomly_edited_templates(session):
    rng, texts = random.Random(1), []
    notices = [template for template in TEMPLATES if not template.exact]
    for _ in range(120):
        sampled_templates = [*rng.choices(notices, k=2), *rng.choices(TEMPLATES, k=2)]
        words = " ".join(
            f"{template.text} {prose(rng, rng.randrange(6))}"
            for template in sampled_templates
        ).split()
        for _ in range(rng.randrange(14)):
            target_pos = rng.randrange(len(words))
            source_pos = rng.randrange(len(words))
            words[target_pos : target_pos + rng.randrange(3)] = words[
                source_pos : source_pos + rng.randrange(5)
            ]
        texts.append(" ".join(words))
    rows = (
        scan_licenses(make_corpus(session, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.spans)) for row in rows] == [
        sorted(compute_license_spans(text, TEMPLATES)) for text in texts
    ]
    assert sum(span.coverage < 1 for row in rows for span in row.spans) > 100


def test_every_template_matches_its_own_text(session):
    spans_per_template = collect_license_spans(
        session, [template.text for template in TEMPLATES], TEMPLATES
    )
    for template, spans in zip(TEMPLATES, spans_per_template):
        assert (template.label, 0, 1) in [
            (label, first_word, coverage) for label, first_word, _, coverage in spans
        ]


def test_phrases_require_exact_word_match(session):
    texts = [
        "MIT_license mit\nLICENSE",
        "submit license",
        "mit licenseé",
        "general public x license",
        "MİT license",
    ]
    assert collect_license_spans(session, texts, BASE_PHRASES) == [
        [("mit", 0, 1, 1), ("mit", 2, 3, 1)],
        [],
        [],
        [],
        [],
    ]


def test_edge_case_rows(session):
    rows = [
        (None, "MIT License"),
        (1, None),
        (2, ""),
        (3, "--"),
        (4, "apache license"),
        (4, "apache license"),
    ]
    rows += [
        (4, "mit"),
        (5, prose(random.Random(0), 200_000) + " GNU General Public License"),
    ]
    assert rows_of(
        scan_licenses(make_corpus(session, rows)),
        "doc_id",
        "n_words",
        "spans.first_word",
    ) == [
        *[(None, 2, (0,)), (1, 0, ()), (2, 0, ()), (3, 0, ())],
        *[(4, 1, ()), (4, 2, (0,)), (5, 200_004, (200_001,))],
    ]


def test_empty_input(session):
    assert scan_licenses(make_corpus(session, [])).count() == 0
