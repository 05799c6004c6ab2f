"""Pool window-level logits into the probability that the whole text has a label.

Two features contribute: the maximum window logit and the mean window probability. Each has a learned slope and
bias, and their odds are summed. A single high-confidence passage therefore flags a text of any length, while
the occasional borderline window found in any long text does not.
"""

from dataclasses import dataclass

import numpy as np

from tallywatch.llm.batches import Ragged
from tallywatch.llm.training import Adam, Weights, sigmoid

# Under the prior, the maximum logit is used as is, and a mean window probability of about this value gives even odds.
_MIN_INFORMATIVE_SHARE = 0.1
_PRIOR = {"slopes": (1.0, 3.0), "biases": (0.0, 0.0)}
_PRIOR_STRENGTH = 0.3
_NEGLIGIBLE_SHARE = 1e-3
# Assumed fraction of incorrect labels. Prevents a positive text with no detectable signal from flattening the slopes.
_LABEL_NOISE = 0.01
_STEPS, _RATE = 200, 0.1


@dataclass(frozen=True)
class WindowPooling:
    """Learned pooling. ``weights`` holds ``slopes`` and ``biases`` for the max-pooled and mean-pooled features."""

    weights: Weights

    def chances(self, logits: Ragged) -> np.ndarray:
        """Return each text's probability from its window ``logits``, or 0 for a text with no windows."""
        return sigmoid(
            np.logaddexp.reduce(self._log_odds(_pooling_features(logits)), axis=1)
        ) * (logits.lengths > 0)

    @classmethod
    def untrained(cls) -> "WindowPooling":
        return cls({name: np.array(values) for name, values in _PRIOR.items()})

    @classmethod
    def fitted(cls, logits: Ragged, labels: np.ndarray) -> "WindowPooling":
        """Fit the maximum a posteriori weights, given a boolean label per text."""
        pooling = cls.untrained()
        features = _pooling_features(logits)[logits.lengths > 0]
        labels = labels[logits.lengths > 0, None]
        optimiser = Adam(pooling.weights)
        for step in range(_STEPS):
            feature_logits = pooling._log_odds(features)
            pooled_logits = np.logaddexp.reduce(feature_logits, axis=1, keepdims=True)
            posterior = sigmoid(
                pooled_logits + np.where(labels, 1, -1) * np.log(1 / _LABEL_NOISE - 1)
            )
            errors = (sigmoid(pooled_logits) - posterior) * np.exp(
                feature_logits - pooled_logits
            )
            grads = {
                "slopes": (errors * features).sum(axis=0),
                "biases": errors.sum(axis=0),
            }
            prior_grads = {
                name: _PRIOR_STRENGTH * (pooling.weights[name] - _PRIOR[name])
                for name in grads
            }
            optimiser.step(
                {name: grads[name] + prior_grads[name] for name in grads},
                _RATE * (1 - step / _STEPS),
            )
        return pooling

    def _log_odds(self, features: np.ndarray) -> np.ndarray:
        return features * self.weights["slopes"] + self.weights["biases"]


def _pooling_features(logits: Ragged) -> np.ndarray:
    """Return each text's maximum window logit and the log of its scaled mean window probability."""
    mean_prob = logits.holding(
        sigmoid(logits.values.astype(np.float64))
    ).reduce() / np.maximum(logits.lengths, 1)
    return np.column_stack(
        [
            logits.reduce(np.maximum),
            np.log((mean_prob + _NEGLIGIBLE_SHARE) / _MIN_INFORMATIVE_SHARE),
        ]
    )
