import math

import pytest

from tests import small
from tokenloom.model.network import PARAMETER_LIMIT_SETTING, Model, NetworkShape
from tokenloom.operators.embeddings import MATRIX_LIMIT_SETTING
from tokenloom.settings import ExampleFormat, PromptStyle, TrainingSettings
from tokenloom.sources.models import load_model


@pytest.mark.parametrize(
    ("settings", "name", "value"),
    [
        (ExampleFormat, "window", 0),
        (ExampleFormat, "class_count", 1),
        (ExampleFormat, "pad_id", -1),
        (ExampleFormat, "positions", "cosine"),
        (ExampleFormat, "fill", "zeros"),
        (TrainingSettings, "epochs", 0),
        (TrainingSettings, "workers", 0),
        (TrainingSettings, "learning_rate", 0.0),
        (TrainingSettings, "learning_rate", math.nan),
        (TrainingSettings, "precision", "int8"),
        (PromptStyle, "tokenizer_mode", "letters"),
    ],
)
def test_invalid_value_error_includes_setting_name(settings, name, value):
    with pytest.raises(ValueError, match=name):
        settings(**{name: value})


def test_rejects_model_too_large_to_broadcast():
    assert NetworkShape(25, 100, 10_000).n_parameters == 1_012_600
    with pytest.raises(ValueError, match="parameters"):
        Model.untrained(
            ExampleFormat(class_count=100_000), TrainingSettings(hidden_size=10_000)
        )


def test_session_config_limits_model_and_embedding_size(spark, configure, given_dir):
    configure(PARAMETER_LIMIT_SETTING, 1_012_599)
    configure(MATRIX_LIMIT_SETTING, 1_000)
    with pytest.raises(ValueError, match=PARAMETER_LIMIT_SETTING):
        load_model(spark, given_dir, "current")
    with pytest.raises(ValueError, match=MATRIX_LIMIT_SETTING):
        len(small.embeddings(spark).matrix)
