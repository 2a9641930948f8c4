"""Detection of license names and notices by diagonal voting, using only built-in Spark functions.

Each word n-gram of a text is hashed and joined to its occurrences in the templates. A hit votes for its
*diagonal*: its position in the text minus its position in the template. A verbatim copy puts all its votes on
one diagonal, and each inserted or deleted word shifts later hits to an adjacent one. Nearby diagonals are
therefore merged into a span, which is verified by aligning its matching words in order (as FASTA does for
proteins; Pearson and Lipman 1988). Only the hits and one row per document are shuffled, and only once.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeledger.llm.corpus import (
    document_key,
    create_local_df,
    read_table,
    text_or_empty,
)
from rangeledger.llm.license_templates import BASE_PHRASES, TEMPLATES, Template

NGRAM_SIZE = 3
MIN_COVERAGE = 0.75
MAX_TEMPLATE_CHARACTERS = 10_000_000
"""Limits the size of the broadcast n-gram index."""

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Longest increasing subsequence by patience sorting: counts the words matched in order in both text and template.
_ORDERED_MATCH_COUNT_SQL = """size(aggregate(
    array_sort(array_distinct(flatten(transform(hits, hit ->
        transform(sequence(0, gram_words - 1), step -> struct(hit.place + step, -hit.offset - step AS back)))))),
    CAST(array() AS array<int>),
    (ends, word) -> concat(
        filter(ends, end -> end < -word.back),
        array(-word.back),
        slice(filter(ends, end -> end >= -word.back), 2, length))))"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and the ``spans`` that match a template, in text order.

    A span has a zero-based ``first_word`` and ``last_word``, the ``template`` index and ``label``, and a
    ``coverage``: the fraction of the template's words matched in order. Coverage is 1 for exact templates and at
    least ``min_coverage`` for others. Spans of different templates may overlap.

    Words are runs of ASCII alphanumeric and non-ASCII characters; matching is case-insensitive for ASCII only.
    Texts are scanned in full, and null is treated as empty. Rows with the same id and text are deduplicated, and
    a null id is treated like any other id. Empty input produces empty output.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    index = _build_template_index(
        docs.sparkSession, templates, ngram_size, min_coverage
    )
    candidates = _merge_diagonals(_find_ngram_matches(docs, index).repartition("key"))

    has_enough_hits = F.expr("size(hits) * gram_words >= needed")
    match_count = F.when(
        F.expr("most_votes = length - gram_words + 1"), F.col("length")
    )
    verified = candidates.withColumn(
        "matched",
        match_count.when(
            has_enough_hits & ~F.col("exact"), F.expr(_ORDERED_MATCH_COUNT_SQL)
        ),
    )
    span = F.struct(
        F.expr("array_min(hits.place) AS first_word"),
        F.expr("array_max(hits.place) + gram_words - 1 AS last_word"),
        "template",
        "label",
        F.expr("matched / length AS coverage"),
    )
    spans = F.sort_array(
        F.collect_list(F.when(F.col("matched") >= F.col("needed"), span))
    )
    return (
        verified.groupBy("key", "n_words")
        .agg(spans.alias("spans"))
        .select("key.doc_id", "n_words", "spans")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and where the three base phrases occur."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(*map(TEMPLATES.index, BASE_PHRASES))
    )
    return scanned.withColumn("base", base_spans).selectExpr(
        "doc_id",
        "CAST(n_words AS long)",
        "CAST(size(base) AS long) AS n_base",
        "CAST(array_min(base.first_word) AS long) AS first_word",
        "CAST(array_max(base.first_word) AS long) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.coverage), 0) AS score",
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[Template],
    ngram_size: int,
    min_coverage: float,
) -> DataFrame:
    """Return a ``gram`` and ``entry`` row per template n-gram. A template shorter than ``ngram_size`` is one n-gram."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_local_df(
        spark, rows, "template int, label string, text string, exact boolean"
    )
    tokenized = (
        templates_df.withColumn("words", _extract_words(F.col("text")))
        .withColumn("length", F.size("words"))
        .where("length > 0")
    )
    min_matches = F.when(F.col("exact"), F.col("length")).otherwise(
        F.ceil(F.col("length") * min_coverage)
    )
    with_thresholds = tokenized.withColumns(
        {"gram_words": F.least("length", F.lit(ngram_size)), "needed": min_matches}
    )
    return with_thresholds.withColumn(
        "offset", F.expr("explode(sequence(0, length - gram_words))")
    ).selectExpr(
        "slice(words, offset + 1, gram_words) AS gram",
        "struct(template, label, exact, length, needed, gram_words, offset) AS entry",
    )


def _find_ngram_matches(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per word position (``place``) and matching index entry, with at least one row per document."""
    ngram_sizes = sorted(
        row[0] for row in index.select("entry.gram_words").distinct().collect()
    )
    if not ngram_sizes:
        raise ValueError("No template has a word")
    tokenized = docs.select(
        document_key().alias("key"), _extract_words(text_or_empty()).alias("words")
    )
    shifted_words = (
        F.slice("words", i + 1, F.size("words")).alias(str(i))
        for i in range(ngram_sizes[-1])
    )
    ngram_arrays = tokenized.select(
        "key",
        F.size("words").alias("n_words"),
        F.arrays_zip(*shifted_words).alias("grams"),
    )
    ngrams = ngram_arrays.select(
        "key", "n_words", F.posexplode_outer("grams").alias("place", "ahead")
    )

    entries_by_ngram = index.groupBy("gram").agg(F.collect_list("entry"))
    for size in ngram_sizes:
        lookup = entries_by_ngram.where(F.size("gram") == size).toDF(
            "gram", f"entries_{size}"
        )
        doc_words = [F.col("ahead")[str(i)] for i in range(size)]
        template_words = [F.get("gram", i) for i in range(size)]
        # Join on the hash, then compare the words to rule out collisions. Spark only compares them on a hash match.
        join_condition = (
            F.xxhash64(*doc_words) == F.xxhash64(*template_words)
        ) & F.array(*doc_words).between(F.col("gram"), F.col("gram"))
        ngrams = ngrams.join(F.broadcast(lookup), join_condition, "left").drop("gram")

    entries = [F.col(f"entries_{size}") for size in ngram_sizes]
    matches = ngrams.where(
        F.coalesce(*entries).isNotNull() | (F.coalesce("place", F.lit(0)) == 0)
    )
    return matches.select(
        "key",
        "n_words",
        "place",
        F.inline_outer(F.flatten(F.array_compact(F.array(*entries)))),
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Group ``hits`` into candidate spans, merging diagonals whose gap is within the template's allowed edit count."""
    group_cols = [
        "key",
        "n_words",
        "template",
        "label",
        "exact",
        "length",
        "needed",
        "gram_words",
    ]
    votes = hits.groupBy(*group_cols, F.expr("place - offset AS diagonal"))
    votes = votes.agg(F.collect_set(F.struct("place", "offset")).alias("hits"))
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) > F.col("length") - F.col("needed")
    bands = votes.withColumn("apart", starts_new_band).withColumn(
        "band", F.count_if("apart").over(diagonal_window)
    )
    return bands.groupBy(*group_cols, "band").agg(
        F.flatten(F.collect_list("hits")).alias("hits"),
        F.max(F.size("hits")).alias("most_votes"),
    )
