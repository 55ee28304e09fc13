"""Data format settings and hyperparameters shared across jobs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

POSITION_VARIANTS = ("sine", "interleaved", "none")
FILL_MODES = ("token", "occurrence")
TOKENIZER_MODES = ("text", "words")
PRECISIONS = ("float32", "float64")

DEFAULT_STORED_BATCH_SIZE = 64
DEFAULT_MAX_NEW_TOKENS = 5
DEFAULT_RETAINED_CHECKPOINTS = 3


def require_at_least(minimum: int, **values: int) -> None:
    """Raise ``ValueError`` for the first keyword argument that is less than ``minimum``."""
    for name, value in values.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")


def require_one_of(choices: Sequence[str], **values: str) -> None:
    """Raise ``ValueError`` for the first keyword argument that is not in ``choices``."""
    for name, value in values.items():
        if value not in choices:
            raise ValueError(
                f"{name} must be one of {', '.join(choices)}, not {value!r}"
            )


def _field_with_help(default: Any, help_text: str) -> Any:
    """Create a dataclass field with CLI help text in its metadata."""
    return field(default=default, metadata={"meaning": help_text})


@dataclass(frozen=True)
class ExampleFormat:
    """Settings for encoding text as model inputs and labels.

    Stored with every training set and model so that all stages use the same format.
    """

    vocabulary: str = _field_with_help(
        "byte_bpe_50k", "byte-pair vocabulary: a name, or a rank file"
    )
    window: int = _field_with_help(5, "tokens in a context")
    embedding_width: int = _field_with_help(5, "numbers in a token's vector")
    class_count: int = _field_with_help(
        10_000, "label classes, into which larger token ids are folded"
    )
    pad_id: int = _field_with_help(
        1, "id put in front of a prompt that is shorter than a context"
    )
    positions: str = _field_with_help(
        "sine", "positional terms in training: sine, interleaved or none"
    )
    fill: str = _field_with_help(
        "token", "draw a missing embedding once per token or per occurrence"
    )
    fill_seed: int = _field_with_help(
        42, "seed of the vectors drawn for missing embeddings"
    )
    split_pattern: str = _field_with_help(
        "", "for a rank file, the regex whose matches are encoded"
    )
    vocabulary_sha256: str = _field_with_help(
        "", "for a rank file, the digest that it must have"
    )

    def __post_init__(self) -> None:
        require_at_least(1, window=self.window, embedding_width=self.embedding_width)
        require_at_least(2, class_count=self.class_count)
        require_at_least(0, pad_id=self.pad_id)
        require_one_of(POSITION_VARIANTS, positions=self.positions)
        require_one_of(FILL_MODES, fill=self.fill)

    @property
    def input_size(self) -> int:
        return self.window * self.embedding_width


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters and runtime settings for model training."""

    hidden_size: int = _field_with_help(100, "width of a new model's hidden layer")
    learning_rate: float = _field_with_help(0.01, "Adam's step size")
    batch_size: int = _field_with_help(32, "examples in one step of a worker")
    averaging_steps: int = _field_with_help(
        42, "steps of a worker between two averagings"
    )
    epochs: int = _field_with_help(3, "passes over the training set")
    seed: int = _field_with_help(
        42, "seed of the starting weights and of the order of the examples"
    )
    workers: int | None = _field_with_help(
        None, "model replicas; by default one per core"
    )
    precision: str = _field_with_help(
        "float32", "type of the training arithmetic: float32 or float64"
    )
    log_every: int = _field_with_help(10, "steps between two entries of the loss log")

    def __post_init__(self) -> None:
        require_at_least(
            1,
            hidden_size=self.hidden_size,
            batch_size=self.batch_size,
            averaging_steps=self.averaging_steps,
            epochs=self.epochs,
            log_every=self.log_every,
        )
        require_at_least(0, seed=self.seed)
        require_one_of(PRECISIONS, precision=self.precision)
        if self.workers is not None:
            require_at_least(1, workers=self.workers)
        if not 0 < self.learning_rate < math.inf:
            raise ValueError(
                f"learning_rate must be positive, not {self.learning_rate}"
            )

    @property
    def rows_per_round(self) -> int:
        """Number of examples each worker reads per parameter-averaging round."""
        return self.batch_size * self.averaging_steps


@dataclass(frozen=True)
class VectorSettings:
    """Settings for learning token embeddings from a corpus."""

    reach: int = _field_with_help(
        2, "places before and after a token in which its neighbours stand"
    )
    iterations: int = _field_with_help(4, "passes over the neighbour counts")
    seed: int = _field_with_help(
        42, "seed of the directions that the passes start from"
    )

    def __post_init__(self) -> None:
        require_at_least(1, reach=self.reach, iterations=self.iterations)
        require_at_least(0, seed=self.seed)


@dataclass(frozen=True)
class PromptStyle:
    """Settings for encoding a prompt as model input.

    Attributes:
        tokenizer_mode: ``text`` encodes the prompt as one string; ``words`` strips sentence
            punctuation and encodes each word separately, as in training.
        with_positions: whether to add the positional encoding used in training.
    """

    tokenizer_mode: str = "text"
    with_positions: bool = False

    def __post_init__(self) -> None:
        require_one_of(TOKENIZER_MODES, tokenizer_mode=self.tokenizer_mode)

    def positions(self, fmt: ExampleFormat) -> str:
        """Return the positional encoding variant for prompts to a model with format ``fmt``."""
        return fmt.positions if self.with_positions else "none"


DEFAULT_FORMAT = ExampleFormat()
DEFAULT_TRAINING = TrainingSettings()
DEFAULT_VECTORS = VectorSettings()
PLAIN_STYLE = PromptStyle()
TRAINING_STYLE = PromptStyle("words", with_positions=True)
