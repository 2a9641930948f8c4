"""Document-level features that distinguish prose from low-quality text, transformed to be roughly normal for prose."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rangeledger.llm.arrays import Characters, Words, ngram_hashes

# Typical value of each ratio in prose. Ratios from short texts are noisy, so they are smoothed toward these priors.
TYPICAL_SHARES = {
    "capitals": 0.03,
    "digits": 0.005,
    "punctuation": 0.03,
    "symbols": 0.002,
    "line_breaks": 0.004,
    "short_words": 0.35,
    "long_words": 0.01,
    "stutters": 0.01,
    "repeated_trigrams": 0.01,
}
DIMENSION = len(TYPICAL_SHARES) + 1

_PRIOR_WORDS = 10
_PRIOR_CHARACTERS = 6 * _PRIOR_WORDS
_PUNCTUATION = ".,;:'\"()-?¿’‘“”„«»–—…。、，"


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: the log word count, then the transformed ratios named in ``TYPICAL_SHARES``."""
    characters = Characters(texts)
    words = Words(texts)
    n_characters = np.diff(characters.offsets)
    n_words = np.diff(words.offsets)
    ratios = {
        **_smooth_ratios(
            _character_counts(characters), n_characters, _PRIOR_CHARACTERS
        ),
        **_smooth_ratios(_word_counts(words), n_words, _PRIOR_WORDS),
    }
    return np.column_stack(
        [
            np.log1p(n_words),
            *(np.arcsin(np.sqrt(ratios[name])) for name in TYPICAL_SHARES),
        ]
    )


def _smooth_ratios(
    counts: dict[str, np.ndarray], totals: np.ndarray, prior_weight: int
) -> dict[str, np.ndarray]:
    return {
        name: (count + prior_weight * TYPICAL_SHARES[name]) / (totals + prior_weight)
        for name, count in counts.items()
    }


def _character_counts(characters: Characters) -> dict[str, np.ndarray]:
    is_punctuation = characters.where(
        lambda chars: pc.is_in(chars, pa.array(list(_PUNCTUATION)))
    )
    is_alnum_or_space = characters.where(
        lambda chars: pc.or_(pc.utf8_is_alnum(chars), pc.utf8_is_space(chars))
    )
    return {
        "capitals": characters.count(characters.where(pc.utf8_is_upper)),
        "digits": characters.count(characters.where(pc.utf8_is_numeric)),
        "punctuation": characters.count(is_punctuation),
        "symbols": characters.count(~(is_alnum_or_space | is_punctuation)),
        "line_breaks": characters.count(characters.codes == ord("\n")),
    }


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    n_texts = len(words.offsets) - 1
    text_indices = np.repeat(np.arange(n_texts), np.diff(words.offsets))
    repeats_previous_word = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )

    # Put the text index in the high bits so that a single sort groups identical trigrams within each text.
    trigrams = (text_indices[2:] << 40) | (
        ngram_hashes(words.hashes, 3) >> np.uint64(24)
    ).astype(np.int64)
    trigrams = np.sort(trigrams[text_indices[2:] == text_indices[:-2]])
    text_indices_by_feature = {
        "short_words": text_indices[words.lengths <= 3],
        "long_words": text_indices[words.lengths >= 16],
        "stutters": text_indices[1:][repeats_previous_word],
        "repeated_trigrams": trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40,
    }
    return {
        name: np.bincount(indices, minlength=n_texts)
        for name, indices in text_indices_by_feature.items()
    }
