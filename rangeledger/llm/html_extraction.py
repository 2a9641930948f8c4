"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth 2009).

A word's score is the probability that a word in that context is content, so it is positive. A tag's score is the
log probability that such a tag occurs inside the content, so it is negative. The names of a token's enclosing
elements scale its score (:mod:`rangeledger.llm.html_scores`). A single pass finds the token span with the highest
sum. The probabilities are learnt from labelled pages: those whose author or an annotator marked the content with
``<article>`` or ``itemprop="articleBody"``. Extraction does not require this markup.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.llm.corpus import read_table, valid_utf8_text
from rangeledger.llm.html_scores import ScoredPage, Weights, iter_self_and_ancestors
from rangeledger.llm.html_tokens import (
    CELL,
    LAYOUT_BLOCKS,
    LINK,
    PAGE_BLOCKS,
    TEXT_BLOCKS,
    Page,
    Token,
    parse_page,
)

TRAINING_PAGES = 5000
MAX_LEARNED_FEATURES = 10_000
"""Only the most frequent features in the training pages are learnt. The others keep their priors."""

# Prior probability of being content, for every token type.
PRIORS = {
    **dict.fromkeys((*TEXT_BLOCKS, CELL), 0.9),
    **dict.fromkeys(LAYOUT_BLOCKS | PAGE_BLOCKS, 0.3),
    LINK: 0.05,
    **{f"<{name}>": 0.8 for name in (*TEXT_BLOCKS, CELL, "inline")},
    **{f"<{name}>": 0.3 for name in LAYOUT_BLOCKS},
    **{f"<{name}>": 0.001 for name in PAGE_BLOCKS},
}

# Tag names, ARIA roles and words in classes and ids that indicate boilerplate, likely boilerplate or likely
# content. Any other word gets a neutral prior.
_BOILERPLATE_NAMES = """navigation banner contentinfo complementary dialog alertdialog header nav aside footer form button
    select label navbar menu breadcrumb breadcrumbs masthead topbar toolbar copyright pagination ad ads adv advert
    adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr notice popup modal
    newsletter subscribe signup login comment comments reply replies disqus"""
_LIKELY_BOILERPLATE_NAMES = (
    "search alert sidebar widget related recommended share sharing social"
)
_LIKELY_CONTENT_NAMES = "article section main content post entry story"
NAME_PRIORS = {
    **dict.fromkeys(_BOILERPLATE_NAMES.split(), 0.0001),
    **dict.fromkeys(_LIKELY_BOILERPLATE_NAMES.split(), 0.05),
    **dict.fromkeys(_LIKELY_CONTENT_NAMES.split(), 0.8),
}

_PRIOR_TOKENS = 20
# The priors keep this weight however uniform the labelled pages are, so the model generalizes to other sites.
_PRIOR_SHARE = 0.2
# If the best span scores below this per word, the page is treated as having no article.
_MIN_WORD_SCORE = 0.005


def fit_weights(pages: DataFrame, sample_size: int = TRAINING_PAGES) -> Weights:
    """Fit weights on the labelled pages in a sample of up to about ``sample_size`` distinct ``html`` values.

    Sampling is based on a hash of the page, so it does not depend on row order. If there are no labelled
    pages, the weights fall back to the priors.
    """
    num_buckets = max(math.ceil(pages.count() / sample_size), 1)
    sample = (
        pages.where(F.xxhash64("html") % num_buckets == 0)
        .select(valid_utf8_text("html").alias("html"))
        .distinct()
    )
    counts = (
        sample.mapInArrow(_count_features, "feature string, inside long, seen long")
        .groupBy("feature")
        .sum()
    )
    totals = {
        row[0]: row[1:]
        for row in counts.orderBy(F.desc("sum(seen)"), "feature").take(
            MAX_LEARNED_FEATURES
        )
    }

    def estimate_probability(feature: str, prior: float) -> float:
        n_content, n_total = totals.get(feature, (0, 0))
        return (1 - _PRIOR_SHARE) * (n_content + _PRIOR_TOKENS * prior) / (
            n_total + _PRIOR_TOKENS
        ) + _PRIOR_SHARE * prior

    tokens = {
        feature: estimate_probability(feature, prior)
        for feature, prior in PRIORS.items()
    }
    names = {*NAME_PRIORS, *(feature[1:] for feature in totals if feature[0] == ".")}
    names = {
        name: estimate_probability(f".{name}", NAME_PRIORS.get(name, 0.5))
        for name in names
    }
    return Weights(
        tokens={
            feature: math.log(prob) if feature[0] == "<" else prob
            for feature, prob in tokens.items()
        },
        names={name: math.log(prob / (1 - prob)) for name, prob in names.items()},
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    positives: Counter[str] = Counter()
    totals: Counter[str] = Counter(dict.fromkeys(PRIORS, 0))
    for html in (html.as_py() for batch in batches for html in batch["html"]):
        for feature, count, is_content in _iter_training_examples(parse_page(html)):
            totals[feature] += count
            positives[feature] += count * is_content
    yield pa.record_batch(
        {
            "feature": list(totals),
            "inside": [positives[key] for key in totals],
            "seen": list(totals.values()),
        }
    )


def _iter_training_examples(page: Page) -> Iterator[tuple[str, int, bool]]:
    """Yield (feature, count, is_content) examples from a labelled page. Element names are prefixed with a dot.

    Tokens in elements already identified as boilerplate by name do not contribute to the token type counts.
    """
    content = {element for element in page.boxes if element.in_article}
    boilerplate = set()
    if not any(element.words for element in content):
        return
    for element in reversed(page.boxes):
        if element in content:
            content.add(element.parent)
    for element in page.boxes:
        yield from ((f".{name}", 1, element in content) for name in element.names)
        has_boilerplate_name = any(
            NAME_PRIORS.get(name, 0.5) < 0.5 for name in element.names
        )
        if (
            element.parent in boilerplate
            or has_boilerplate_name
            and element not in content
        ):
            boilerplate.add(element)
    for token in page.tokens:
        if not token.implied and token.box not in boilerplate:
            yield token.feature, token.words if token.text else 1, token.box.in_article


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice, preferring the first and shortest on ties. It is empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span = slice(start, end)
            best_sum = running_sum
    return best_span


def extract_page_text(html: str, weights: Weights) -> str:
    """Return the text of the blocks that overlap the page's highest-scoring span, one block per line.

    Low-confidence elements in the interior of the span, such as an advert between two paragraphs, are excluded.
    """
    page = parse_page(html)
    scored = ScoredPage(page, weights)
    best_span = find_max_subarray(scored.scores)
    text_tokens = [token for token in page.tokens[best_span] if token.words]
    if not text_tokens or max(scored.scores[best_span]) < _MIN_WORD_SCORE * max(
        token.words for token in text_tokens
    ):
        return ""
    allowed = {
        None,
        *iter_self_and_ancestors(text_tokens[0].box),
        *iter_self_and_ancestors(text_tokens[-1].box),
    }
    blocks = groupby(
        _expand_to_block_boundaries(page.tokens, best_span),
        lambda token: token.ends_block,
    )
    texts = (
        "".join(token.text for token in block if scored.doubt[token.box] in allowed)
        for _, block in blocks
    )
    return "\n".join(filter(None, (" ".join(text.split()) for text in texts)))


def _expand_to_block_boundaries(
    tokens: Sequence[Token], span: slice
) -> Sequence[Token]:
    start, stop = span.start, span.stop
    while start and not tokens[start - 1].ends_block:
        start -= 1
    while stop < len(tokens) and not tokens[stop].ends_block:
        stop += 1
    return tokens[start:stop]


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Replace each row's ``html`` with its main ``text``, overwriting any existing ``text`` column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    The whole page is parsed, however long or malformed. Nulls and pages without an article produce an empty
    string. Rows are processed independently, so duplicates are preserved and empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), weights) for html in column], pa.string()
        )

    return pages.withColumn("text", extract(valid_utf8_text("html"))).drop("html")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_weights(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )
