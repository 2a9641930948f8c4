"""Naive reference implementations of selected operators, used to compute expected results in tests."""

import math
import re
import unicodedata
from collections import defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise

import numpy as np

from rangeledger.llm.text_statistics import TYPICAL_SHARES


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def group_turns_by_conversation(rows):
    """Group (id, turn, role, text) tuples into an ordered list of (role, text) pairs per conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def summarize_trie(conversations):
    """Build a prefix trie from a mapping of conversation ids to turns, and yield one summary row per node."""
    nodes, children = [], {}
    for conv_id, turns in sorted(conversations.items()):
        path = [None]
        for turn in [("", ""), *turns]:
            if (path[-1], turn) not in children:
                children[path[-1], turn] = len(nodes)
                nodes.append(
                    {
                        "path": path[1:],
                        "size": len(turn[1]),
                        "members": [],
                        "ends": [],
                        "figures": [0, 0, 0],
                    }
                )
            path.append(children[path[-1], turn])
            nodes[path[-1]]["members"].append(conv_id)
        nodes[path[-1]]["ends"].append(str(conv_id))
    for node in nodes[1:]:
        nodes[node["path"][-1]]["figures"][0] += 1
    for node in nodes:
        for ancestor in [node, *(nodes[node_id] for node_id in node["path"])]:
            ancestor["figures"][1] += not node["figures"][0]
            ancestor["figures"][2] += (len(node["members"]) - 1) * node["size"]
    for node in nodes:
        parent = nodes[node["path"][-1]]["members"][0] if node["path"] else None
        members = node["members"]
        terminal_digest = digest(",".join(node["ends"]))
        yield members[0], len(node["path"]), parent, len(members), *node[
            "figures"
        ], terminal_digest


def merkle_leaf(row):
    """Return the Merkle leaf hash of an (id, source, language, length, text) tuple."""
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def _build_merkle_tree(leaves, arity):
    level, proofs, span = leaves, [[] for _ in leaves], 1
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // span
            start = node_index - node_index % arity
            proof.append(
                (
                    "".join(level[start:node_index]),
                    "".join(level[node_index + 1 : start + arity]),
                )
            )
        level, span = [
            digest(*level[start : start + arity])
            for start in range(0, len(level), arity)
        ], span * arity
    return level[0], proofs


def compute_merkle_proofs(rows, arity=3):
    """Yield each row with its leaf hash, source subroot, root and inclusion proof."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, merkle_leaf(row))
    ):
        rows_by_source[row[1] is not None, (row[1] or "").encode()].append(row)
    groups = [rows_by_source[source_key] for source_key in sorted(rows_by_source)]
    trees = [
        _build_merkle_tree(list(map(merkle_leaf, group)), arity) for group in groups
    ]
    root, subroot_proofs = _build_merkle_tree([subroot for subroot, _ in trees], arity)
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for row, proof in zip(group, proofs):
            yield row, merkle_leaf(row), subroot, root, (*proof, *subroot_proof)


def merkle_fold(leaf, proof):
    for left, right in proof:
        leaf = digest(left, leaf, right)
    return leaf


def compute_mixture_targets(sizes, weights, scale, max_epochs):
    """Compute per-source targets, allocating first to sources that hit the epoch cap and redistributing the rest."""
    targets = dict.fromkeys(sizes, 0)
    remaining_budget = Fraction(scale) * sum(sizes.values())
    sources = sorted(
        (source for source in sizes if weights.get(source)),
        key=lambda source: sizes[source] / weights[source],
    )
    for index, source in enumerate(sources):
        share = (
            remaining_budget
            * weights[source]
            / sum(weights[other] for other in sources[index:])
        )
        targets[source] = min(share, max_epochs * sizes[source])
        remaining_budget -= targets[source]
    return targets


def compute_sampled_blocks(words_by_source, targets, samples, block_words):
    """Yield (shard, slot, source, words) for each sampled block, given each source's word list."""
    remaining = {source: round(target) for source, target in targets.items()}
    for shard, slot, source, block in samples:
        sampled_words = words_by_source[source][block * block_words :][
            : min(block_words, remaining[source])
        ]
        remaining[source] -= len(sampled_words)
        yield shard, slot, source, tuple(sampled_words)
    assert not any(remaining.values())


def _tokenize_license(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _longest_chain(matches):
    chain_lengths = {}
    for pos, offset in sorted(matches):
        prev_lengths = (
            length
            for (prev_pos, prev_offset), length in chain_lengths.items()
            if prev_pos < pos and prev_offset < offset
        )
        chain_lengths[pos, offset] = 1 + max(prev_lengths, default=0)
    return max(chain_lengths.values())


def compute_license_spans(text, templates):
    """Yield (first word index, last word index, template index, label, coverage) per span, by brute-force matching."""
    words = _tokenize_license(text)
    for template_index, template in enumerate(templates):
        template_words = _tokenize_license(template.text)
        ngram_size, min_matches = min(len(template_words), 3), (
            len(template_words)
            if template.exact
            else math.ceil(0.75 * len(template_words))
        )
        hits = sorted(
            (pos - offset, pos, offset)
            for pos in range(len(words) - ngram_size + 1)
            for offset in range(len(template_words) - ngram_size + 1)
            if words[pos] == template_words[offset]
            and words[pos : pos + ngram_size]
            == template_words[offset : offset + ngram_size]
        )
        bands = []
        for hit in hits:
            if (
                not bands
                or hit[0] - bands[-1][-1][0] > len(template_words) - min_matches
            ):
                bands.append([])
            bands[-1].append(hit)
        for band in bands:
            matches = {
                (pos + step, offset + step)
                for _, pos, offset in band
                for step in range(ngram_size)
            }
            if (match_count := _longest_chain(matches)) >= min_matches:
                yield min(matches)[0], max(matches)[
                    0
                ], template_index, template.label, match_count / len(template_words)


def prose_statistics(text):
    """Compute the quality classifier's features by iterating over the text's characters and words."""
    words = re.findall(r"[^\W_]+", text.lower())
    trigrams = list(zip(words, words[1:], words[2:]))
    special_chars = [char for char in text if not (char.isalnum() or char.isspace())]
    punctuation_count = sum(
        char in ".,;:'\"()-?¿’‘“”„«»–—…。、，" for char in special_chars
    )
    char_counts = {
        "capitals": sum(map(str.isupper, text)),
        "digits": sum(unicodedata.category(char)[0] == "N" for char in text),
        "punctuation": punctuation_count,
        "symbols": len(special_chars) - punctuation_count,
        "line_breaks": text.count("\n"),
    }
    word_counts = {
        "short_words": sum(len(word) <= 3 for word in words),
        "long_words": sum(len(word) >= 16 for word in words),
        "stutters": sum(word == next_word for word, next_word in pairwise(words)),
        "repeated_trigrams": len(trigrams) - len(set(trigrams)),
    }
    smoothed_ratios = [
        (count + prior * TYPICAL_SHARES[name]) / (total + prior)
        for counts, total, prior in (
            (char_counts, len(text), 60),
            (word_counts, len(words), 10),
        )
        for name, count in counts.items()
    ]
    return [
        math.log(1 + len(words)),
        *(math.asin(math.sqrt(ratio)) for ratio in smoothed_ratios),
    ]


def compute_quality_scores(
    texts, labels, pooling=0.5, shrinkage=0.02, min_variance=1e-5
):
    """Return scores by id, given texts and labels by id, using explicit matrix inverses and determinants."""
    features = {
        doc_id: np.array(prose_statistics(text or "")) for doc_id, text in texts.items()
    }
    classes = [
        np.array([features[doc_id] for doc_id in labels if labels[doc_id] == label])
        for label in (0, 1)
    ]
    covariances = [np.cov(examples.T, bias=True) for examples in classes]
    pooled_cov = sum(
        len(examples) * class_cov for examples, class_cov in zip(classes, covariances)
    ) / len(labels)
    variances = np.concatenate(classes).var(axis=0) + min_variance
    log_densities = []
    for examples, class_cov in zip(classes, covariances):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        shrinkage_target = (
            np.diag(variances) * np.trace(blended_cov / variances) / len(variances)
        )
        covariance = (
            (1 - shrinkage) * blended_cov
            + shrinkage * shrinkage_target
            + min_variance * np.eye(len(variances))
        )
        deviations = np.array(list(features.values())) - examples.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", deviations, np.linalg.inv(covariance), deviations
        )
        log_densities.append(
            math.log(len(examples) + 1)
            - np.linalg.slogdet(covariance)[1] / 2
            - distances / 2
        )
    posteriors = (1 + np.tanh((log_densities[1] - log_densities[0]) / 2)) / 2
    return {
        doc_id: posterior if features[doc_id][0] else 0
        for doc_id, posterior in zip(features, posteriors)
    }
