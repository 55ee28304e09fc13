"""Small synthetic formats, models and datasets for operator and job tests."""

import random
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tests.support import create_df
from tokenloom.model.network import Model
from tokenloom.operators.embeddings import Embeddings
from tokenloom.settings import ExampleFormat, TrainingSettings

FORMAT = ExampleFormat(window=2, embedding_width=2, class_count=8)
SETTINGS = TrainingSettings(
    hidden_size=6, batch_size=4, averaging_steps=3, precision="float64"
)

LINES_SCHEMA = "file_id long, line_no long, line_text string"
EXAMPLES_SCHEMA = "example_id long, shard_id long, features array<double>, label int"


def embeddings(
    spark: SparkSession, *lines: str, fmt: ExampleFormat = FORMAT
) -> Embeddings:
    lines_df = create_df(spark, enumerate(lines), "line_no long, line_text string")
    return Embeddings.from_lines(lines_df, fmt)


def model(
    fmt: ExampleFormat = FORMAT, hidden_size: int = SETTINGS.hidden_size
) -> Model:
    """Build a model with random weights, biases and Adam moments."""
    untrained_model = Model.untrained(fmt, replace(SETTINGS, hidden_size=hidden_size))
    state = np.random.default_rng(3).normal(size=untrained_model.state.shape) * [
        [1],
        [0.01],
        [0.01],
    ]
    state[2] **= 2
    return replace(untrained_model, state=state, adam_step=17)


def make_learnable_examples(count: int) -> list[tuple]:
    """Generate examples labeled with the argmax of their features, skewed toward shard 40."""
    features = np.random.default_rng(count).normal(size=(count, FORMAT.input_size))
    shard_ids = [40, 40, 40, -3, 40, 8]
    return [
        (index, shard_ids[index % 6], row.tolist(), int(row.argmax()))
        for index, row in enumerate(features)
    ]


def examples(spark: SparkSession, count: int) -> DataFrame:
    return create_df(spark, make_learnable_examples(count), EXAMPLES_SCHEMA)


def random_lines(seed: int, files: int) -> list[tuple]:
    """Generate short lines across many blocks and spans, often without words or punctuation."""
    rng = random.Random(seed)
    fragments = [
        "",
        " ",
        "\t",
        ".",
        "?",
        "!",
        "a",
        "b c",
        "word",
        "unbelievable",
        " x y z ",
        "é",
    ]
    lines = []
    for file_id in range(files):
        file_fragments = rng.sample(fragments, rng.randint(2, len(fragments)))
        line_no = -600
        for _ in range(rng.randint(1, 40)):
            line_no += rng.choice([1, 1, 200, 512, 2**23])
            text = "".join(rng.choices(file_fragments, k=rng.randint(0, 3)))
            lines += [(file_id, line_no, text or None)] * rng.choice([1, 1, 2])
    return rng.sample(lines, len(lines))


def as_records(lines: list[tuple]) -> list[dict]:
    return [dict(zip(("file_id", "line_no", "line_text"), line)) for line in lines]
