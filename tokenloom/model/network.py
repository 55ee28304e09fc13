"""The next-token model, ``softmax((x @ w1 + b1) @ w2 + b2)``, and its optimizer state."""

import hashlib
import logging
from dataclasses import dataclass, replace

import numpy as np

from tokenloom.settings import ExampleFormat, TrainingSettings

# Every task holds the full model, with two optimizer moments per weight: 1.5 GiB at this limit.
PARAMETER_LIMIT_SETTING = "spark.tokenloom.maxModelParameters"
MAX_PARAMETERS = 2**26

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class NetworkShape:
    """The input, hidden and output layer sizes."""

    input_size: int
    hidden_size: int
    class_count: int

    def require_at_most(self, limit: int) -> None:
        """Raise ``ValueError`` if a model of this shape has too many parameters to broadcast."""
        if self.n_parameters > limit:
            raise ValueError(
                f"{self} has over {limit} parameters; see {PARAMETER_LIMIT_SETTING}"
            )

    @property
    def tensors(self) -> dict[str, tuple[int, int]]:
        """The shape of each tensor, in the order of the flat parameter vector."""
        return {
            "w1": (self.input_size, self.hidden_size),
            "b1": (1, self.hidden_size),
            "w2": (self.hidden_size, self.class_count),
            "b2": (1, self.class_count),
        }

    @property
    def n_parameters(self) -> int:
        return sum(n_rows * n_cols for n_rows, n_cols in self.tensors.values())

    def rows(self) -> list[tuple[str, int, int]]:
        """Return ``(tensor, row_idx, length)`` for each matrix row, in flat vector order."""
        return [
            (tensor, row_idx, n_cols)
            for tensor, (n_rows, n_cols) in self.tensors.items()
            for row_idx in range(n_rows)
        ]

    def row_offsets(self) -> np.ndarray:
        """Return each matrix row's offset in the flat vector, followed by the total length."""
        return np.cumsum([0, *(length for _, _, length in self.rows())], dtype=np.int32)

    def layers(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return hidden and output layer views of flat vectors, each with its bias row last."""
        hidden, output = np.split(
            flat, [(self.input_size + 1) * self.hidden_size], axis=-1
        )
        return (
            hidden.reshape(*flat.shape[:-1], -1, self.hidden_size),
            output.reshape(*flat.shape[:-1], -1, self.class_count),
        )


@dataclass(frozen=True, eq=False)
class Model:
    """The model state used for broadcasting, training and storage.

    Attributes:
        shape: the layer sizes.
        state: three flat vectors: the weights, and Adam's first and second moments.
        adam_step: the number of optimizer steps taken so far.
        learning_rate: the learning rate used in training.
        fmt: the example format used to convert text to model input.
    """

    shape: NetworkShape
    state: np.ndarray
    adam_step: int
    learning_rate: float
    fmt: ExampleFormat

    @classmethod
    def untrained(
        cls,
        fmt: ExampleFormat,
        settings: TrainingSettings,
        max_parameters: int = MAX_PARAMETERS,
    ) -> "Model":
        """Initialize seeded Xavier weights (Glorot and Bengio, 2010) and zero biases and moments."""
        shape = NetworkShape(fmt.input_size, settings.hidden_size, fmt.class_count)
        shape.require_at_most(max_parameters)
        state = np.zeros((3, shape.n_parameters), settings.precision)
        rng = np.random.default_rng(settings.seed)
        for layer in shape.layers(state[0]):
            weights = layer[:-1]
            weights[:] = rng.normal(0, np.sqrt(2 / sum(weights.shape)), weights.shape)
        return cls(shape, state, 0, settings.learning_rate, fmt)

    @property
    def weights(self) -> np.ndarray:
        return self.state[0]

    def without_unpaired_moments(self) -> "Model":
        """Return a copy with the first moment reset wherever the second moment is zero.

        Adam never produces such a state, but a partially saved model can contain it, and the next
        step would divide the first moment by a near-zero value.
        """
        weights, first_moment, second_moment = self.state
        is_unpaired = (second_moment == 0) & (first_moment != 0)
        if is_unpaired.any():
            logger.warning(
                "cleared %d first moments without a second one", is_unpaired.sum()
            )
        return replace(
            self,
            state=np.stack(
                [weights, np.where(is_unpaired, 0, first_moment), second_moment]
            ),
        )

    def checksum(self) -> str:
        """Return a digest of all model state that affects further training."""
        digest = hashlib.sha256(repr((self.shape, self.adam_step, self.fmt)).encode())
        digest.update(np.ascontiguousarray(self.state, np.float64))
        return digest.hexdigest()

    def weight_norm(self) -> float:
        return float(np.linalg.norm(self.weights.astype(np.float64)))


def append_bias_column(inputs: np.ndarray) -> np.ndarray:
    """Append a column of ones, to be multiplied by a layer's bias row."""
    return np.hstack([inputs, np.ones((len(inputs), 1), inputs.dtype)])


def logit_gradient(logits: np.ndarray, labels: np.ndarray) -> float:
    """Overwrite ``logits`` with each row's cross-entropy gradient and return the summed loss."""
    label_indices = np.arange(len(labels)), labels
    logits -= logits.max(axis=1, keepdims=True)
    label_logits = logits[label_indices]
    np.exp(logits, out=logits)
    exp_sums = logits.sum(axis=1)
    logits /= exp_sums[:, None]
    logits[label_indices] -= 1
    return float(np.sum(np.log(exp_sums) - label_logits, dtype=np.float64))
