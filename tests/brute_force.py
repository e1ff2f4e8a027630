"""Naive single-machine reference implementations used to verify the Spark algorithms."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np


def split_line(line: str, separator: str) -> list[str] | None:
    """Parse a line into fields character by character. Return None if it is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == separator:
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def uniform(key: int, seed: int = 10) -> float:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def pairwise_auc(labels, scores) -> float:
    positives = [
        score for label, score in zip(labels, scores, strict=True) if label == 1
    ]
    negatives = [
        score for label, score in zip(labels, scores, strict=True) if label == 0
    ]
    return float(np.mean((np.sign(np.subtract.outer(positives, negatives)) + 1) / 2))


def fit_svm_weights(
    x, labels, iterations: int, step: float, regularization: float
) -> np.ndarray:
    signed_x = np.asarray(x, float) * (2 * np.asarray(labels) - 1)[:, None]
    weights = np.zeros(signed_x.shape[1])
    for iteration in range(1, iterations + 1):
        rate = step / math.sqrt(iteration)
        neg_gradient = signed_x[signed_x @ weights < 1].sum(axis=0)
        prev_weights = weights
        weights = (
            weights * (1 - rate * regularization) + rate / len(signed_x) * neg_gradient
        )
        tolerance = 0.001 * max(np.linalg.norm(weights), 1)
        if iteration > 1 and np.linalg.norm(weights - prev_weights) < tolerance:
            break
    return weights


def compute_split_thresholds(values, bins: int) -> list:
    sorted_values = sorted(values)
    ranks = (math.ceil(i * len(sorted_values) / bins) for i in range(1, bins))
    return sorted({sorted_values[rank - 1] for rank in ranks} - {sorted_values[-1]})


def impurity(labels, criterion: str) -> float:
    proportions = [count / len(labels) for count in Counter(labels.tolist()).values()]
    if criterion == "gini":
        return 1 - sum(p * p for p in proportions)
    return -sum(p * math.log2(p) for p in proportions)


def tree_nodes(x, labels, criterion: str, max_depth: int, bins: int) -> list[tuple]:
    """Fit a tree and return ``path, feature, threshold, label, rows, correct`` per node, by path."""
    x, labels = np.asarray(x), np.asarray(labels)
    candidates = [
        (i, threshold)
        for i in range(x.shape[1])
        for threshold in compute_split_thresholds(x[:, i], bins)
    ]

    def compute_gain(rows, feature, threshold) -> float:
        is_left = x[rows, feature] <= threshold
        weighted_impurity = sum(
            len(child) * impurity(labels[child], criterion)
            for child in (rows[is_left], rows[~is_left])
        )
        return impurity(labels[rows], criterion) - weighted_impurity / len(rows)

    def build_subtree(path: str, rows) -> list[tuple]:
        counts = np.bincount(labels[rows])
        node_stats = counts.argmax(), len(rows), counts.max()
        can_split = len(path) - 1 < max_depth and counts.max() < len(rows)
        gains = (
            [compute_gain(rows, *candidate) for candidate in candidates]
            if can_split
            else []
        )
        best_gain = max(gains, default=0)
        if best_gain <= 1e-9:
            return [(path, None, None, *node_stats)]
        feature, threshold = candidates[np.argmax(np.array(gains) >= best_gain - 1e-9)]
        is_left = x[rows, feature] <= threshold
        descendants = build_subtree(path + "L", rows[is_left]) + build_subtree(
            path + "R", rows[~is_left]
        )
        return [(path, feature, threshold, *node_stats), *descendants]

    return build_subtree("T", np.arange(len(labels)))


def predict_proba_from_layers(layers, x) -> np.ndarray:
    """Run a forward pass. Each layer is a weight matrix whose last row holds the biases."""
    for layer in layers:
        preactivations = np.column_stack([x, np.ones(len(x))]) @ layer
        x = np.maximum(preactivations, 0)
    return 1 / (1 + np.exp(-preactivations[:, 0]))


def predict_proba_from_edges(edges: list[dict], inputs: dict[str, float]) -> float:
    activations = inputs
    for layer in (1, 2, 3):
        preactivations, activations = defaultdict(float), {**activations, "bias": 1.0}
        for edge in edges:
            if edge["layer"] == layer:
                preactivations[edge["to_unit"]] += edge["weight"] * activations.get(
                    edge["from_unit"], 0.0
                )
        activations = {unit: max(total, 0.0) for unit, total in preactivations.items()}
    return 1 / (1 + math.exp(min(-preactivations["out"], 700)))


def mean_log_loss(probabilities, labels) -> float:
    clipped = np.clip(probabilities, 1e-7, 1 - 1e-7)
    return float(
        -np.mean(
            np.where(np.asarray(labels) == 1, np.log(clipped), np.log(1 - clipped))
        )
    )


def numeric_gradient(function, point: np.ndarray, step: float = 1e-6) -> np.ndarray:
    deltas = np.eye(len(point)) * step
    return np.array(
        [
            (function(point + delta) - function(point - delta)) / (2 * step)
            for delta in deltas
        ]
    )


def adam(params: np.ndarray, gradient_fns) -> np.ndarray:
    """Apply one Adam step per gradient function and return the updated parameters."""
    first_moment = second_moment = 0
    for step, gradient_fn in enumerate(gradient_fns, start=1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        bias_corrected = first_moment / (1 - 0.9**step), second_moment / (
            1 - 0.999**step
        )
        params = params - 0.001 * bias_corrected[0] / (
            np.sqrt(bias_corrected[1]) + 1e-8
        )
    return params
