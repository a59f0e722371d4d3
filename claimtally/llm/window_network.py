"""A neural network that predicts a masked token's class from its context window.

Each context token has a position-specific embedding, and their sum feeds one hidden layer. The output is a two-level
hierarchical softmax (group, then index within the group), so a token costs two small softmaxes (Goodman, 2001).
"""

import math

import numpy as np

from claimtally.llm.words import sizes_to_offsets

N_GROUPS = 32
N_CLASSES = N_GROUPS * N_GROUPS
CONTEXT_OFFSETS = (-2, -1, 1, 2)

_HIDDEN_SIZE = 16
# Each position has one embedding per class, plus a padding embedding for text boundaries.
_EMBEDDINGS_PER_POSITION = N_CLASSES + 1
# The last column of each output layer holds its bias.
_SHAPES = {
    "embeddings": (_HIDDEN_SIZE, len(CONTEXT_OFFSETS) * _EMBEDDINGS_PER_POSITION),
    "groups": (N_GROUPS, _HIDDEN_SIZE + 1),
    "places": (N_GROUPS, N_GROUPS, _HIDDEN_SIZE + 1),
}
_LAYER_OFFSETS = sizes_to_offsets(
    np.array([math.prod(shape) for shape in _SHAPES.values()])
)


def _unpack_layers(parameters: np.ndarray) -> list[np.ndarray]:
    """Return the layers as views into the flat parameter vector used for storage, transfer and averaging."""
    return [
        part.reshape(shape)
        for part, shape in zip(
            np.split(parameters, _LAYER_OFFSETS[1:-1]), _SHAPES.values()
        )
    ]


def init_parameters(class_counts: np.ndarray, seed: int) -> np.ndarray:
    """Initialize the parameters so that the network predicts the class frequencies regardless of context."""
    parameters = np.zeros(_LAYER_OFFSETS[-1], np.float32)
    embeddings, group_weights, class_weights = _unpack_layers(parameters)
    embeddings[:] = np.random.default_rng(seed).normal(0, 0.1, embeddings.shape)
    counts = class_counts.reshape(N_GROUPS, N_GROUPS) + 0.01
    group_weights[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
    class_weights[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return parameters


def build_contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return context embedding indices with shape (position, token). Contexts never cross text boundaries."""
    padding = max(CONTEXT_OFFSETS)
    indices = np.arange(len(classes)) + padding * np.repeat(
        np.arange(1, len(bounds)), np.diff(bounds)
    )
    padded = np.full(len(classes) + padding * len(bounds), N_CLASSES)
    padded[indices] = classes
    return np.stack(
        [
            padded[indices + shift] + i * _EMBEDDINGS_PER_POSITION
            for i, shift in enumerate(CONTEXT_OFFSETS)
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(np.maximum(logits, -60, out=logits), out=logits)
    logits /= logits.sum(axis=0)
    return logits


class ForwardPass:
    """A forward pass over a batch of tokens, sorted by group so that each group needs one matrix multiplication."""

    def __init__(
        self, parameters: np.ndarray, context: np.ndarray, classes: np.ndarray
    ):
        embeddings, group_weights, class_weights = _unpack_layers(parameters)
        self.parameters = parameters
        self.order = np.argsort((classes // N_GROUPS).astype(np.uint8), kind="stable")
        self.context = context.take(self.order, axis=1)
        group, index_in_group = np.divmod(classes[self.order], N_GROUPS)
        token_indices = np.arange(len(classes))
        self.true_group = (group, token_indices)
        self.true_place = (index_in_group, token_indices)
        group_offsets = sizes_to_offsets(
            np.bincount(group, minlength=N_GROUPS)
        ).tolist()
        self.members = [
            slice(start, end) for start, end in zip(group_offsets, group_offsets[1:])
        ]

        self.hidden = np.ones((_HIDDEN_SIZE + 1, len(classes)), parameters.dtype)
        np.tanh(
            np.ascontiguousarray(embeddings.T).take(self.context, axis=0).sum(axis=0).T,
            out=self.hidden[:-1],
        )
        self.group_odds = _softmax(group_weights @ self.hidden)
        class_logits = [
            weights @ self.hidden[:, members]
            for weights, members in zip(class_weights, self.members)
        ]
        self.place_odds = _softmax(np.concatenate(class_logits, axis=1))

    def log_probabilities(self) -> np.ndarray:
        """Return the log-probability of each token's true class, in input order."""
        result = np.empty(len(self.order))
        result[self.order] = np.log(self.group_odds[self.true_group]) + np.log(
            self.place_odds[self.true_place]
        )
        return result

    def gradient(self) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood."""
        _, group_weights, class_weights = _unpack_layers(self.parameters)
        gradient = np.zeros_like(self.parameters)
        d_embeddings, d_group_weights, d_class_weights = _unpack_layers(gradient)
        group_error = self.group_odds.copy()
        class_error = self.place_odds.copy()
        group_error[self.true_group] -= 1
        class_error[self.true_place] -= 1
        d_group_weights[:] = group_error @ self.hidden.T
        d_hidden = group_weights.T @ group_error
        for weights, d_weights, members in zip(
            class_weights, d_class_weights, self.members
        ):
            d_weights[:] = class_error[:, members] @ self.hidden[:, members].T
            d_hidden[:, members] += weights.T @ class_error[:, members]
        d_hidden *= 1 - self.hidden * self.hidden
        for d_embedding, d_unit in zip(d_embeddings, d_hidden):
            for embedding_indices in self.context:
                np.add.at(d_embedding, embedding_indices, d_unit)
        return gradient / len(self.order)
