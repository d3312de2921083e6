"""A linear-chain conditional random field whose tag 0 means "outside every span".

``transitions[a, b]`` scores tag ``b`` after tag ``a``. Sequences are padded with an outside tag at both ends.
"""

from __future__ import annotations

import numpy as np

OUTSIDE = 0


def loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed negative log-likelihood of ``tags`` and its gradients w.r.t. emissions and transitions.

    ``emissions`` has shape (steps, tags, batch); ``tags`` has shape (steps, batch).
    """
    num_steps, num_tags, batch_size = emissions.shape
    max_emissions = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - max_emissions, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    padding = np.zeros((1, num_tags, batch_size))
    padding[:, OUTSIDE] = 1
    exp_emissions = np.concatenate([padding, exp_emissions, padding])

    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scale = np.ones((num_steps + 2, 1, batch_size))
    for step in range(1, num_steps + 2):
        forward[step] *= exp_transitions.T @ forward[step - 1]
        scale[step] = forward[step].sum(axis=0)
        forward[step] /= scale[step]
    exp_emissions /= scale
    for step in range(num_steps, -1, -1):
        backward[step] = exp_transitions @ (
            exp_emissions[step + 1] * backward[step + 1]
        )

    def sum_adjacent_pairs(
        from_weights: np.ndarray, to_weights: np.ndarray
    ) -> np.ndarray:
        return np.tensordot(from_weights[:-1], to_weights[1:], ([0, 2], [0, 2]))

    gold = np.concatenate(
        [padding, tags[:, None] == np.arange(num_tags)[:, None], padding]
    )
    gold_transition_counts = sum_adjacent_pairs(gold, gold)
    loss = (
        np.log(scale).sum()
        + max_emissions.sum()
        - (gold[1:-1] * emissions).sum()
        - (gold_transition_counts * transitions).sum()
    )
    grad_emissions = (forward * backward - gold)[1:-1]
    grad_transitions = (
        exp_transitions * sum_adjacent_pairs(forward, exp_emissions * backward)
        - gold_transition_counts
    )
    return (
        float(loss),
        grad_emissions.astype(emissions.dtype),
        grad_transitions.astype(transitions.dtype),
    )


def outside_margins(transitions: np.ndarray) -> np.ndarray:
    """Return each tag's maximum gain in incoming plus outgoing transition score over the outside tag.

    Where the outside tag's emission exceeds every other by more than this margin, the best path must use
    the outside tag. Such steps split a sequence into segments that can be decoded independently and exactly.
    """
    incoming_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
    return incoming_gain + (transitions - transitions[[OUTSIDE]]).max(axis=1)


def viterbi_decode(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the Viterbi paths of concatenated sequences as one batch; ``emissions`` has a row per step."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    backpointers = np.zeros(emissions.shape, np.uint8)
    scores = transitions[OUTSIDE] + emissions[starts].astype(np.float64)
    for step, num_active in enumerate(active_counts[1:], 1):
        rows = starts[:num_active] + step
        candidate_scores = scores[:num_active, :, None] + transitions
        backpointers[rows] = candidate_scores.argmax(axis=1)
        scores[:num_active] = candidate_scores.max(axis=1) + emissions[rows]

    tags = np.zeros(len(emissions), np.uint8)
    tags[starts + lengths - 1] = (scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        rows = starts[: active_counts[step]] + step
        tags[rows - 1] = backpointers[rows, tags[rows]]
    return tags
