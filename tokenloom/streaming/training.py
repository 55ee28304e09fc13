"""Online training on a stream of examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tokenloom.model.network import Model
from tokenloom.operators.evaluation import compare_models
from tokenloom.operators.examples import valid_examples
from tokenloom.operators.training import train_epochs
from tokenloom.operators.workload import Workload, resolve_worker_count
from tokenloom.settings import (
    DEFAULT_TRAINING,
    DEFAULT_RETAINED_CHECKPOINTS,
    TrainingSettings,
)
from tokenloom.sources.models import ModelCheckpoints
from tokenloom.streaming.sinks import start_sink


def train_continuously(
    examples: DataFrame,
    model: Model,
    location: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    available_now: bool = False,
    clear_unpaired_moments: bool = True,
    keep_states: int = DEFAULT_RETAINED_CHECKPOINTS,
) -> StreamingQuery:
    """Train once on every valid example in a stream, with one pass per micro-batch.

    The weights, optimizer state and batch ID are committed atomically to the ``ModelCheckpoints``
    at ``location``, so no example is trained on twice after a restart. ``model`` is used only if no
    checkpoint exists yet; that first run also fixes the worker count. With
    ``clear_unpaired_moments``, training starts from ``Model.without_unpaired_moments``.
    """
    checkpoints = ModelCheckpoints(examples.sparkSession, location, keep_states)
    if restored := checkpoints.restore():
        model, metadata = restored
    else:
        model, metadata = (
            model.without_unpaired_moments() if clear_unpaired_moments else model
        ), {}
    n_trained = metadata.get("n_trained", 0)
    settings = resolve_worker_count(
        examples.sparkSession, settings, metadata.get("workers")
    )

    def train_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal model, n_trained
        try:
            workload = Workload.shuffled(batch.persist(), ["example_id"], settings)
        finally:
            batch.unpersist()
        with workload:
            trained_model = next(train_epochs(workload, model, settings)).model
        total_trained = n_trained + workload.n_examples
        checkpoints.save(
            trained_model,
            batch_id=batch_id,
            n_trained=total_trained,
            workers=settings.workers,
        )
        model, n_trained = trained_model, total_trained

    return start_sink(
        valid_examples(examples, model.fmt), location, train_batch, available_now
    )


def read_trained_model(spark: SparkSession, location: str) -> tuple[Model, int]:
    """Return the latest model saved by ``train_continuously`` and its training example count."""
    if not (restored := ModelCheckpoints(spark, location).restore()):
        raise ValueError(f"no model is stored at {location}")
    model, metadata = restored
    return model, metadata["n_trained"]


def evaluate_training_progress(
    examples: DataFrame, initial_model: Model, location: str
) -> DataFrame:
    """Return one row comparing the latest checkpoint to ``initial_model`` on valid ``examples``."""
    trained_model, n_trained = read_trained_model(examples.sparkSession, location)
    return compare_models(
        examples, {"start": initial_model, "trained": trained_model}
    ).selectExpr(
        f"{n_trained}L AS n_trained",
        "start_loss AS loss_before",
        "trained_loss AS loss_after",
        "try_divide(both_right + only_trained_right, n_examples) AS accuracy_after",
    )
