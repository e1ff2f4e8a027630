"""Naive reference implementations of the operators, written for clarity rather than speed."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby, pairwise, product


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def cluster_by_jaccard(
    rows, ngram: int = 5, threshold: Fraction = Fraction(4, 5)
) -> dict:
    """Compare all pairs and return each document's shingle count, component and degree."""
    shingle_sets, edges = {}, []
    for doc_id, text in rows:
        words = split_words(text, lower=True)
        starts = range(max(len(words) - ngram + 1, 1)) if words else []
        shingle_sets[doc_id] = {
            " ".join(words[start : start + ngram]) for start in starts
        }
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            edges.append((left, right))
    component = find_connected_components(shingle_sets, edges)
    degree = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(shingles), component[doc_id], degree[doc_id])
        for doc_id, shingles in shingle_sets.items()
    }


def remove_repeated_spans(rows, window_size: int) -> dict:
    """Drop previously seen byte windows; return each document's removed ranges and kept bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            window = data[start : start + window_size]
            if window in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return result


def repetition_counts(text: str | None) -> tuple[int, ...]:
    """Count words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    """Allocate the budget by weight, redistributing any excess over a source's epoch cap."""
    targets = {source: 0.0 for source in sizes if not weights[source]}
    while unallocated := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = [
            source
            for source in unallocated
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        for source in capped or unallocated:
            targets[source] = min(scale * weights[source], max_epochs * sizes[source])
    return targets


def count_padded_tokens(histogram: dict, boundaries) -> int:
    """Return the total token count after padding each sequence to its bucket boundary."""
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


def pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return ``kind, start, end`` for matches meeting the minimum length, by start then rule order."""
    keywords = "(?:password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", rf"""(?ai){keywords}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def unigram_scores(rows, is_training_doc) -> dict:
    """Return token, in-vocabulary and total training counts and add-one log10 probability per id."""
    tokens = {doc_id: [*split_words(text, lower=True), " end"] for doc_id, text in rows}
    counts = Counter(
        token
        for doc_id in tokens
        if is_training_doc(doc_id)
        for token in tokens[doc_id]
    )
    denominator = counts.total() + len(counts) + 1
    return {
        doc_id: (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            denominator - len(counts) - 1,
            math.fsum(
                math.log10((counts[token] + 1) / denominator) for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    }


def path_probabilities(model, symbols) -> dict:
    """Return the joint probability of the observed sequence and each hidden state path."""
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(model.emission[symbol_state] for symbol_state in zip(symbols, path))
        for path in product(range(len(model.start)), repeat=len(symbols))
    }


def find_top_k_matches(queries, candidates, k: int) -> list[tuple]:
    """Score all pairs and return ``query_id, rank, vec_id, score`` for each query's top ``k``."""
    matches = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        matches += [
            (query_id, i + 1, vec_id, -score)
            for i, (score, vec_id) in enumerate(scores[:k])
        ]
    return sorted(matches)
