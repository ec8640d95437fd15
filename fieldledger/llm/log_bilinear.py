"""A log-bilinear language model trained with noise-contrastive estimation (NCE).

The predicted embedding is the sum of the context token embeddings, each multiplied by its position's weight matrix.
A token's score is its fixed log frequency plus the dot product of its output embedding and that prediction
(Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models", 2012).
"""

from dataclasses import dataclass

import numpy as np

from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_STEP_TOKENS = 1024
_NOISE_SAMPLES = 64
_LEARNING_RATE = 0.1

# Small enough for a batch's scores over the whole output vocabulary to fit in the CPU cache.
_SCORING_BATCH_SIZE = 256

# Cap on exponents that keeps exp() safely within the float32 range.
_MAX_EXPONENT = 60


@dataclass(frozen=True)
class LogBilinear:
    """``parameters`` stacks the input embeddings, one weight matrix per ``context`` position and the output embeddings.

    ``frequencies`` is the unigram distribution of the outputs, used as both the bias and the noise distribution.
    """

    parameters: np.ndarray
    frequencies: np.ndarray
    context: int

    @classmethod
    def untrained(
        cls,
        input_vocab_size: int,
        frequencies: np.ndarray,
        context: int,
        dimensions: int,
    ) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution, using a fixed seed."""
        rng = np.random.default_rng(0)
        input_emb = rng.normal(0, 0.1, (input_vocab_size, dimensions))
        weights = np.tile(np.eye(dimensions), (context, 1)) / context
        parameters = np.vstack(
            [input_emb, weights, np.zeros((len(frequencies), dimensions))]
        )
        return cls(parameters.astype(np.float32), frequencies, context)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, normalised over all outputs."""
        input_emb, weights, output_emb = self._layers(self.parameters)
        predicted = (
            input_emb.take(contexts, axis=0).reshape(len(targets), len(weights))
            @ weights
        )
        # Use an upper bound on the scores to shift them so that exp() cannot overflow.
        upper_bound = (
            np.linalg.norm(predicted, axis=1) * np.linalg.norm(output_emb, axis=1).max()
        )
        shift = np.maximum(upper_bound - _MAX_EXPONENT, 0)
        augmented = np.column_stack([predicted, -shift])
        projection = np.insert(output_emb.T, output_emb.shape[1], 1, axis=0)
        frequencies = self.frequencies.astype(np.float32)
        normalizers = np.empty(len(targets))
        for start in range(0, len(targets), _SCORING_BATCH_SIZE):
            scores = augmented[start : start + _SCORING_BATCH_SIZE] @ projection
            normalizers[start : start + _SCORING_BATCH_SIZE] = (
                np.exp(scores, out=scores) @ frequencies
            )
        target_scores = (
            np.einsum("ij,ij->i", predicted, output_emb.take(targets, axis=0)) - shift
        )
        return target_scores + np.log(self.frequencies[targets] / normalizers)

    def train(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        squared_grad_sums: np.ndarray,
        rng: np.random.Generator,
    ):
        """Run one AdaGrad epoch in place, accumulating each row's squared gradients in ``squared_grad_sums``."""
        batches = np.array_split(
            rng.permutation(len(targets)), len(targets) // _STEP_TOKENS + 1
        )
        noise_batches = rng.choice(
            len(self.frequencies), (len(batches), _NOISE_SAMPLES), p=self.frequencies
        )
        for batch_indices, noise_ids in zip(batches, noise_batches):
            gradient = self._gradient(
                contexts.take(batch_indices, axis=0), targets[batch_indices], noise_ids
            )
            squared_grad_sums += (
                np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            )
            self.parameters[:] -= (
                gradient * (_LEARNING_RATE / np.sqrt(squared_grad_sums))[:, None]
            )

    def _gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE loss gradient for a mini-batch whose examples all share the same noise samples."""
        input_emb, weights, output_emb = self._layers(self.parameters)
        context_emb = input_emb.take(contexts, axis=0).reshape(
            len(targets), len(weights)
        )
        predicted = context_emb @ weights
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb[noise_ids]
        target_errors = (
            _nce_probability_inplace(np.einsum("ij,ij->i", predicted, target_emb))[
                :, None
            ]
            - 1
        )
        noise_errors = _nce_probability_inplace(predicted @ noise_emb.T)
        predicted_grad = target_errors * target_emb + noise_errors @ noise_emb

        gradient = np.zeros_like(self.parameters)
        input_grad, weight_grad, output_grad = self._layers(gradient)
        _scatter_add_rows(input_grad, contexts.ravel(), predicted_grad @ weights.T)
        weight_grad += context_emb.T @ predicted_grad
        _scatter_add_rows(output_grad, targets, target_errors * predicted)
        _scatter_add_rows(output_grad, noise_ids, noise_errors.T @ predicted)
        return gradient

    def _layers(self, stacked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        outputs_start = len(stacked) - len(self.frequencies)
        weights_start = outputs_start - self.context * stacked.shape[1]
        return (
            stacked[:weights_start],
            stacked[weights_start:outputs_start],
            stacked[outputs_start:],
        )


def _nce_probability_inplace(scores: np.ndarray) -> np.ndarray:
    """Overwrite ``scores`` with the probability of being data, not noise. The shared frequency term cancels out."""
    odds = np.exp(np.minimum(scores, _MAX_EXPONENT, out=scores), out=scores)
    return np.divide(odds, odds + _NOISE_SAMPLES, out=odds)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Apply ``table[row_indices] += values``, accumulating over duplicate indices.

    The fast path of ``np.add.at`` needs 1-D arrays and NumPy's canonical dtype object, which an unpickled array
    lacks but a view has. Viewing the data as complex numbers processes two columns at once.
    """
    view_dtype = np.float32 if table.shape[1] % 2 else np.complex64
    for column, updates in zip(
        table.view(view_dtype).T,
        values.reshape(len(row_indices), -1).view(view_dtype).T,
    ):
        np.add.at(column, row_indices, updates)
