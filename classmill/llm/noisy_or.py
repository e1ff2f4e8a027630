"""Multiple-instance logistic regression, trained on bag-level labels with noisy-OR pooling."""

from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.25
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99
_EPSILON = 1e-12


class Bags(NamedTuple):
    """Labelled bags of instances with sparse binary features.

    Features are in coordinate (COO) format: instance ``hit_instance[i]`` has ``hit_feature[i]``.
    Instances with no active features are identical, so ``plain`` stores only their count per bag.
    """

    labels: np.ndarray
    plain: np.ndarray
    instance_bag: np.ndarray
    hit_instance: np.ndarray
    hit_feature: np.ndarray


def hazard(logits: np.ndarray | float) -> np.ndarray:
    """Return the hazard ``-log(1 - p)`` of each instance.

    A bag is negative only if all its instances are, so its hazard is the sum of theirs.
    """
    return np.logaddexp(0.0, logits)


def probability(hazards: np.ndarray) -> np.ndarray:
    """Return the probability that an instance or bag with the given hazard is positive."""
    return -np.expm1(-hazards)


def fit_noisy_or(
    bags: Bags, penalties: np.ndarray, steps: int
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by projected Adam on the bag log loss with per-weight L1 penalties.

    Weights are constrained to be non-negative, so one feature cannot offset another. A feature
    that only occurs in bags already explained by other features has its weight shrunk to zero.
    """
    n_instances = bags.plain.sum() + len(bags.instance_bag)
    initial_bias = np.log((bags.labels.sum() + 0.01) / (n_instances + 1))
    parameters = np.append(np.zeros(len(penalties)), initial_bias)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gradient = loss_gradient(bags, parameters[:-1], parameters[-1])
        gradient[:-1] += penalties
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + _EPSILON
        learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        parameters -= learning_rate * first_moment / (1 - _MOMENTUM**step) / scale
        np.maximum(parameters[:-1], 0.0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def loss_gradient(bags: Bags, weights: np.ndarray, bias: float) -> np.ndarray:
    """Return the gradient of the total log loss with respect to the weights, then the bias."""
    scores = np.bincount(
        bags.hit_instance, weights[bags.hit_feature], len(bags.instance_bag)
    )
    hazards = hazard(bias + scores)
    totals = np.bincount(
        bags.instance_bag, hazards, len(bags.labels)
    ) + bags.plain * hazard(bias)
    grad_totals = 1 - bags.labels / np.maximum(probability(totals), _EPSILON)
    grad_logits = grad_totals[bags.instance_bag] * probability(hazards)
    grad_bias = grad_logits.sum() + grad_totals @ bags.plain * probability(hazard(bias))
    grad_weights = np.bincount(
        bags.hit_feature, grad_logits[bags.hit_instance], len(weights)
    )
    return np.append(grad_weights, grad_bias)
