"""Token scoring for web pages: positive for words, negative for tags.

A token's base score is the learnt weight of its type. This is adjusted by the log-odds that the enclosing element
is content, summed over its learnt name weights, contents and position. An element with negative log-odds is
*low-confidence*. All scores inside it are scaled down equally, so its text stays contiguous and can still be selected
if the page has nothing better. Its own tags carry a penalty that offsets the most its words could score, so a span
never extends into it on length alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from rangeledger.llm.html_tokens import Element, Page

# Log-odds that an element is content. These cannot be learnt because the labels are derived from page markup.
_BASE_LOG_ODDS = 1.5
_CONTAINS_HEADLINE_WEIGHT = 12.0
_OUTSIDE_STORY_WEIGHT = -14.0
_IN_ARTICLE_WEIGHT = 0.5
_IN_PARAGRAPH_WEIGHT = 3.0
_LINK_HEAVY_WEIGHT = -1.0
_PROSE_HEAVY_WEIGHT = 3.0

_SENTENCE_WORDS = 15
_LOW_CONFIDENCE_WORDS = 20
"""The effective word count of a low-confidence element is capped at this value times its odds."""
_INNER_TAG_SHARE = 0.02


@dataclass(frozen=True)
class Weights:
    """Model weights: ``tokens`` maps token types to weights, and ``names`` maps element names to content log-odds."""

    tokens: Mapping[str, float]
    names: Mapping[str, float]

    def of_names(self, element: Element) -> float:
        """Sum the most negative and most positive log-odds among the element's names, each defaulting to 0."""
        log_odds = [0, *(self.names.get(name, 0) for name in element.names)]
        return min(log_odds) + max(log_odds)


class ScoredPage:
    """A page's token ``scores``, plus ``doubt``, which maps each element to its nearest low-confidence ancestor-or-self.

    The *story* is the innermost ``<article>`` or ``<main>`` containing the headline, if there is one.
    """

    def __init__(self, page: Page, weights: Weights):
        self._weights = weights
        headline_path = list(iter_self_and_ancestors(_find_headline(page, weights)))
        story = next(
            (
                element
                for element in headline_path
                if element.marks_article or element.tag == "main"
            ),
            None,
        )
        self._holds_headline = set(headline_path)
        self._around_story = (
            set(iter_self_and_ancestors(story.parent)) if story else set()
        )

        root, *elements = page.boxes
        self.doubt: dict[Element, Element | None] = {root: None}
        scale, tag_scale, penalty = {root: 1.0}, {}, {}
        in_story = {story} if story and story.marks_article else set()
        for element in elements:
            parent = element.parent
            scale[element], self.doubt[element], penalty[element] = (
                scale[parent],
                self.doubt[parent],
                0.0,
            )
            if (element.names or parent in self._around_story) and (
                log_odds := self._log_odds(element)
            ) < 0:
                scale[element] *= (
                    math.exp(log_odds)
                    * _LOW_CONFIDENCE_WORDS
                    / (_LOW_CONFIDENCE_WORDS + element.words)
                )
                self.doubt[element], penalty[element] = (
                    element,
                    scale[element] * element.words,
                )
            if parent in in_story:
                in_story.add(element)
            wraps_headline = (
                element in self._holds_headline
                and not element.prose
                and parent.tag not in ("", "body")
            )
            tag_scale[element] = scale[parent] * (
                _INNER_TAG_SHARE if parent in in_story or wraps_headline else 1
            )
        for element in self._around_story:
            scale[element] *= math.exp(_OUTSIDE_STORY_WEIGHT)

        self.scores = [
            (
                weights.tokens[feature] * word_count * scale[element]
                if feature[0] != "<"
                else weights.tokens[feature] * (not implied) * tag_scale[element]
                - penalty[element]
            )
            for feature, word_count, _, _, element, implied in page.tokens
        ]

    def _log_odds(self, element: Element) -> float:
        contains_headline = element in self._holds_headline
        return (
            _BASE_LOG_ODDS
            + self._weights.of_names(element)
            + min(math.log2(1 + element.prose / _SENTENCE_WORDS), _PROSE_HEAVY_WEIGHT)
            + _CONTAINS_HEADLINE_WEIGHT * contains_headline
            + _OUTSIDE_STORY_WEIGHT
            * (element.parent in self._around_story and not contains_headline)
            + _IN_ARTICLE_WEIGHT * element.in_article
            + _IN_PARAGRAPH_WEIGHT * (element.parent.block == "p")
            + _LINK_HEAVY_WEIGHT * (2 * element.link_words > element.words)
        )


def iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and its ancestors, innermost first."""
    while element:
        yield element
        element = element.parent


def _find_headline(page: Page, weights: Weights) -> Element | None:
    """Find the best top-level heading by nearby prose, rewarding article markup and penalizing boilerplate names."""
    root, *elements = page.boxes
    name_score, prose = {root: 0.0}, {root: 0}
    for element in elements:
        is_page_root = element.tag in ("html", "body")
        name_score[element] = name_score[element.parent] + (
            min(weights.of_names(element), 0) if element.names else 0
        )
        prose[element] = 0 if is_page_root else element.prose or prose[element.parent]

    def score_heading(heading: Element) -> float:
        return math.log1p(prose[heading]) + name_score[heading] / 3 + heading.in_article

    for tag in ("h1", "h2"):
        if headings := [
            element
            for element in elements
            if element.tag == tag and (prose[element] or not name_score[element])
        ]:
            return max(headings, key=score_heading)
    return None
