"""Feature hashing and class-factored softmax for the maximum-entropy language model, vectorized over token arrays.

A token's *slot* encodes its class and its index within that class. Each of these two factors is predicted by a softmax
of the same width. Each context feature hashes to one column of a weight table with one row per outcome. For the second
factor, the class is included in the feature hash. Each token therefore accesses only a few columns.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import GOLDEN_RATIO, concat_ranges

# Feature templates, as (`Tokens` attribute, distance) pairs. Over words: a bigram, a trigram and a 1-skip bigram.
# Over slots, which rare words share: a bigram and a 2-skip bigram.
CONTEXTS = (
    (("words", 1),),
    (("words", 1), ("words", 2)),
    (("words", 2),),
    (("slots", 1),),
    (("slots", 3),),
)

_START_PADDING_HASH = np.uint64(2**64 - 1)
_TOKEN_BATCH_SIZE = 2**15


class Tokens(NamedTuple):
    """Tokenized texts: concatenated word hashes (`words`), their `slots`, and per-text offsets (`bounds`)."""

    words: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray


class _Choices(NamedTuple):
    """One softmax factor for a token batch: active feature columns, observed outcomes and predicted probabilities."""

    stretch: slice
    columns: np.ndarray
    outcomes: np.ndarray
    probabilities: np.ndarray


def slot_log_probabilities(
    tokens: Tokens, weights: np.ndarray, slot_masses: np.ndarray
) -> np.ndarray:
    """Return log10 P(slot | context) for each token.

    With all-zero weights, this reduces to the prior given by `slot_masses`, a (class, within-class index) matrix.
    """
    log_probs = np.zeros(len(tokens.words))
    for batch_slice, _, outcomes, probabilities in _iter_choices(
        tokens, weights, slot_masses
    ):
        log_probs[batch_slice] += np.log10(
            probabilities[outcomes, np.arange(len(outcomes))]
        )
    return log_probs


def add_feature_counts(
    counts: np.ndarray, tokens: Tokens, weights: np.ndarray, slot_masses: np.ndarray
) -> None:
    """Accumulate observed feature counts into `counts[0]` and the model's expected counts into `counts[1]`.

    Their difference is the gradient of the log-likelihood.
    """
    observed = counts[0].reshape(-1)
    expected = counts[1]
    for _, columns, outcomes, probabilities in _iter_choices(
        tokens, weights, slot_masses
    ):
        np.add.at(
            observed, (outcomes * weights.shape[1] + columns).ravel(), np.float32(1)
        )
        for expected_row, outcome_probs in zip(expected, probabilities):
            for feature_columns in columns:
                np.add.at(expected_row, feature_columns, outcome_probs)


def _iter_choices(
    tokens: Tokens, weights: np.ndarray, slot_masses: np.ndarray
) -> Iterator[_Choices]:
    width, table_size = weights.shape
    class_prior = (slot_masses.sum(axis=1, keepdims=True) / slot_masses.sum()).astype(
        np.float32
    )
    member_priors = (
        slot_masses / np.maximum(slot_masses.sum(axis=1, keepdims=True), 1)
    ).T.astype(np.float32, order="C")
    contexts = _context_hashes(tokens)
    for start in range(0, len(tokens.words), _TOKEN_BATCH_SIZE):
        batch_slice = slice(start, start + _TOKEN_BATCH_SIZE)
        classes, member_indices = np.divmod(tokens.slots[batch_slice], width)
        factors = (
            (classes, class_prior, np.uint64(width)),
            (
                member_indices,
                member_priors.take(classes, axis=1),
                classes.astype(np.uint64),
            ),
        )
        for outcomes, prior, salt in factors:
            columns = (
                (((contexts[:, batch_slice] + salt) * GOLDEN_RATIO >> 32) * table_size)
                >> 32
            ).view(np.int64)
            scores = (
                np.exp(
                    np.stack(
                        [row.take(columns, mode="wrap").sum(axis=0) for row in weights]
                    )
                )
                * prior
            )
            yield _Choices(batch_slice, columns, outcomes, scores / scores.sum(axis=0))


def _context_hashes(tokens: Tokens) -> np.ndarray:
    """Return hashes with one row per `CONTEXTS` entry and one column per token. Contexts never cross text boundaries."""
    hashes = np.empty((len(CONTEXTS), len(tokens.words)), np.uint64)
    for context_idx, context in enumerate(CONTEXTS):
        combined = np.full(1, context_idx + 1, np.uint64) << 32
        for attribute, distance in context:
            lagged = np.roll(getattr(tokens, attribute), distance).view(np.uint64)
            lagged[
                concat_ranges(
                    tokens.bounds[:-1], np.minimum(np.diff(tokens.bounds), distance)
                )
            ] = _START_PADDING_HASH
            combined = (combined + lagged) * GOLDEN_RATIO
            combined ^= combined >> 29
        hashes[context_idx] = combined
    return hashes
