"""Noisy-or multiple-instance learning: a bag is positive if any instance is (Maron and Lozano-Pérez 1998)."""

from dataclasses import dataclass

import numpy as np

# An instance's probability is the sigmoid of its evidence minus this offset. The sigmoid is rescaled to be 0 at zero
# evidence, so that a bag stays negative no matter how many zero-evidence instances it contains.
LOGIT_OFFSET = 2.0


@dataclass
class Bags:
    """Labelled bags of instances with sparse binary features.

    Instance ``i`` occurs ``copies[i]`` times in bag ``bag[i]``. Instance ``instance[j]`` has feature ``feature[j]``.
    """

    labels: np.ndarray
    bag: np.ndarray
    copies: np.ndarray
    instance: np.ndarray
    feature: np.ndarray

    def loss(
        self, log_leak: float, weights: np.ndarray
    ) -> tuple[float, float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradients with respect to ``log_leak`` and ``weights``.

        The leak is a baseline hazard added to every bag. It accounts for positive labels that no feature explains.
        """
        evidence = np.bincount(self.instance, weights[self.feature], len(self.bag))
        leak = np.exp(log_leak)
        bag_hazards = (
            np.bincount(self.bag, self.copies * hazard(evidence), len(self.labels))
            + leak
        )
        bag_probs = probability(bag_hazards)
        hazard_grad = np.where(self.labels, 1 - 1 / bag_probs, 1)
        evidence_grad = (
            hazard_grad[self.bag] * self.copies / (1 + np.exp(LOGIT_OFFSET - evidence))
        )
        loss = np.where(self.labels, -np.log(bag_probs), bag_hazards).sum()
        return (
            loss,
            leak * hazard_grad.sum(),
            np.bincount(self.feature, evidence_grad[self.instance], len(weights)),
        )


def hazard(evidence: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for each instance. Under noisy-or, a bag's hazard is the sum of its instance hazards."""
    return np.logaddexp(0, evidence - LOGIT_OFFSET) - np.logaddexp(0, -LOGIT_OFFSET)


def probability(hazards: np.ndarray) -> np.ndarray:
    """Convert instance or bag hazards to positive-class probabilities."""
    return np.abs(np.expm1(-hazards))


def fit_noisy_or(
    bags: Bags,
    num_features: int,
    l1: float,
    l2: float,
    num_steps: int,
    learning_rate: float = 0.3,
) -> np.ndarray:
    """Fit the feature weights using Adam with linear learning rate decay and L1 and L2 regularisation.

    Weights are non-negative, so benign features cannot cancel out a harmful one. The L2 penalty shifts weight from rare
    features to shared ones, which lets the model generalise.
    """
    params = np.append(np.ones(num_features), -4.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        _, leak_grad, weights_grad = bags.loss(params[-1], params[:-1])
        gradient = np.append(weights_grad + l1 + l2 * params[:-1], leak_grad)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        params -= learning_rate * (1 - step / (num_steps + 1)) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1]
