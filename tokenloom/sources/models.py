"""Model persistence: one header per model, and one row per matrix row with its optimizer moments.

Each model is saved to its own Parquet folder with the header denormalized into every row, so the
folder is self-contained. Folders with ``saved_models`` and ``model_params`` tables can also be read.
"""

import json
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tokenloom.filesystem import HadoopPath, OwnFolder
from tokenloom.model.network import (
    MAX_PARAMETERS,
    PARAMETER_LIMIT_SETTING,
    Model,
    NetworkShape,
)
from tokenloom.runtime import get_positive_int_conf
from tokenloom.settings import (
    DEFAULT_RETAINED_CHECKPOINTS,
    ExampleFormat,
    require_at_least,
)
from tokenloom.sources.commits import (
    Commit,
    CommitLog,
    resolve_current_path,
    commit_overwrite,
)
from tokenloom.sources.journal import Journal, Record
from tokenloom.sources.tables import (
    SCHEMAS,
    conform_to_schema,
    read_table,
    get_table_path,
)

STATE_COLUMNS = ("weights", "adam_m", "adam_v")

_HEADER_SCHEMA = f"{SCHEMAS['saved_models']}, example_format string"
# Weights rarely repeat, so Parquet would build a dictionary only to fall back to plain encoding.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


class ModelError(ValueError):
    """Raised when a stored model is missing or invalid."""


@dataclass(frozen=True)
class ModelTables:
    """Unvalidated header and parameter tables for any number of stored models."""

    headers: DataFrame
    params: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> "ModelTables":
        if HadoopPath(spark, get_table_path(location, "saved_models")).exists():
            headers_df = read_table(spark, location, "saved_models")
            return cls(
                headers_df.withColumn("example_format", lit(None).cast("string")),
                read_table(spark, location, "model_params"),
            )
        df = spark.read.parquet(resolve_current_path(spark, location))
        return cls(
            conform_to_schema(df, _HEADER_SCHEMA).distinct(),
            conform_to_schema(df, SCHEMAS["model_params"]),
        )

    def save(self, location: str) -> None:
        """Overwrite ``location`` with all models that have a header, in a single job."""
        _commit_models(self.params.join(self.headers, "model_name"), location)

    def load(self, name: str | None = None, with_optimizer: bool = False) -> Model:
        """Load and validate a model; ``name`` is optional if there is only one.

        Raises ``ModelError`` if the rows do not exactly match the shape in the header or any value
        is non-finite. Optimizer moments default to zero if they were not saved or not requested.
        """
        headers_df = (
            self.headers
            if name is None
            else self.headers.filter(col("model_name") == name)
        )
        header_rows = headers_df.take(2)
        if len(header_rows) != 1:
            raise ModelError(
                "name one of the models"
                if header_rows
                else f"model {name!r} has no header"
            )
        header = header_rows[0]
        shape = NetworkShape(header.input_size, header.hidden_size, header.class_count)
        shape.require_at_most(get_max_parameters(self.params.sparkSession))
        stored_format = json.loads(header.example_format or "{}")
        fmt = ExampleFormat(**{**stored_format, "class_count": shape.class_count})
        if fmt.input_size != shape.input_size:
            raise ModelError(
                f"the input width is {shape.input_size}, not {fmt.input_size}"
            )
        params_df = self.params.filter(col("model_name") == header.model_name)
        state = _collect_state(
            params_df, shape, STATE_COLUMNS if with_optimizer else ("weights",)
        )
        adam_step = (header.adam_step or 0) if with_optimizer else 0
        return Model(shape, state, adam_step, header.learning_rate, fmt)


@dataclass(frozen=True)
class ModelReplicas:
    """A model replicated across executors, so it can be saved without collecting it to the driver.

    Attributes:
        header: a model that supplies the metadata; its state is ignored.
        copies: an RDD with one full replica in each of its first ``count`` partitions.
    """

    header: Model
    copies: RDD
    count: int


class ModelCheckpoints:
    """Checkpoints of a long training run, each committed with a metadata record.

    All records are retained in a ``Journal``. Each run retains its last ``keep`` checkpoints, so
    training can resume from before a divergence. A checkpoint is deleted only after a newer one is
    committed, and checkpoints from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keep: int = DEFAULT_RETAINED_CHECKPOINTS,
    ):
        require_at_least(1, keep=keep)
        self._spark, self._keep = spark, keep
        self._log = CommitLog(spark, location)
        self._own_states: dict[int, OwnFolder] = {}

    def save(
        self,
        model: Model | ModelReplicas,
        run_metadata: Record | None = None,
        **record: Any,
    ) -> None:
        """Checkpoint ``model`` with its ``record``. ``run_metadata`` applies to the whole run."""
        latest = self._log.latest()
        history = self.history()
        expired_versions = list(self._own_states)[
            : max(len(self._own_states) + 1 - self._keep, 0)
        ]
        retained_versions = [
            version
            for version in _get_retained_states(latest)
            if version not in expired_versions
        ]
        with self._log.commit(
            run=run_metadata or {}, batch_id=record.get("batch_id")
        ) as commit:
            checkpoint_dir = commit.folder.create_folder("data")
            writer = _model_to_df(self._spark, model, "model").write.options(
                **_NO_DICTIONARY_OPTIONS
            )
            writer.mode("append").parquet(str(checkpoint_dir))
            history.append(record, commit)
            commit.info["states"] = [*retained_versions, commit.number]
        self._own_states[commit.number] = checkpoint_dir
        for version in expired_versions:
            self._own_states.pop(version).remove()

    def restore(self) -> tuple[Model, Record] | None:
        """Load the latest checkpoint and its record, or return ``None`` if there is none."""
        if not (latest := self._log.latest()):
            return None
        return (
            load_model(self._spark, latest.path(), with_optimizer=True),
            self.history().last(),
        )

    def states(self) -> list[str]:
        """Return the retained checkpoint paths, oldest first, for use with ``load_model``."""
        return self._log.paths(_get_retained_states(self._log.latest()))

    def run(self) -> Record:
        """Return the run metadata from the latest checkpoint, or an empty dict if there is none."""
        latest = self._log.latest()
        return latest.info["run"] if latest else {}

    def history(self) -> Journal:
        """Return a snapshot of all checkpoint records, reading only the latest commit marker."""
        return Journal(self._spark, self._log)


def _get_retained_states(latest: Commit | None) -> list[int]:
    return latest.info["states"] if latest else []


def get_max_parameters(spark: SparkSession) -> int:
    """Return the session's limit on the number of model parameters."""
    return get_positive_int_conf(spark, PARAMETER_LIMIT_SETTING, MAX_PARAMETERS)


def load_model(
    spark: SparkSession,
    location: str,
    name: str | None = None,
    with_optimizer: bool = False,
) -> Model:
    """Load a model from ``location``; see ``ModelTables.load``."""
    return ModelTables.read(spark, location).load(name, with_optimizer)


def save_model(
    spark: SparkSession, model: Model, location: str, name: str = "model"
) -> None:
    """Overwrite ``location`` with ``model``, including its optimizer state."""
    _commit_models(_model_to_df(spark, model, name), location)


def _model_to_df(
    spark: SparkSession, model: Model | ModelReplicas, name: str
) -> DataFrame:
    """Serialize a model to a DataFrame. Values are stored losslessly as doubles."""
    if isinstance(model, ModelReplicas):
        iter_shard = partial(_iter_param_shard, count=model.count, name=name)
        params, model = model.copies.mapPartitionsWithIndex(iter_shard), model.header
    else:
        params = _build_params_table(model, name)
    header_cols = {
        **{field: lit(size) for field, size in asdict(model.shape).items()},
        "learning_rate": lit(float(model.learning_rate)),
        "adam_step": lit(model.adam_step).cast("long"),
        "example_format": lit(json.dumps(asdict(model.fmt))),
    }
    schema = StructType.fromDDL(SCHEMAS["model_params"])
    return spark.createDataFrame(params, schema, verifySchema=False).withColumns(
        header_cols
    )


def _build_params_table(model: Model, name: str) -> pa.Table:
    tensors, row_indexes, _ = zip(*model.shape.rows())
    state = {
        column: pa.ListArray.from_arrays(
            model.shape.row_offsets(), values.astype(np.float64)
        )
        for column, values in zip(STATE_COLUMNS, model.state)
    }
    return pa.table(
        {
            "model_name": [name] * len(tensors),
            "tensor": tensors,
            "row_idx": row_indexes,
            **state,
        }
    )


def _iter_param_shard(
    copy_no: int, copies: Iterable[Model], count: int, name: str
) -> Iterator[tuple]:
    """Yield every ``count``-th row of ``_build_params_table``; arrays reach the JVM as raw bytes."""
    for model in copies:
        rows = zip(model.shape.rows(), model.shape.row_offsets())
        for (tensor, row_idx, length), start in islice(rows, copy_no, None, count):
            vectors = model.state[:, start : start + length].astype(np.float64)
            yield name, tensor, row_idx, *(
                array("d", values.tobytes()) for values in vectors
            )


def _commit_models(df: DataFrame, location: str) -> None:
    commit_overwrite(
        df.withColumn("name", col("model_name")), location, partition_by="name"
    )


def _collect_state(
    params_df: DataFrame, shape: NetworkShape, columns: tuple[str, ...]
) -> np.ndarray:
    expected_rows = shape.rows()
    width_expr = f"if(tensor IN ('w1', 'b1'), {shape.hidden_size}, {shape.class_count})"
    # Replace oversized arrays with empty ones and fetch at most one extra row, so the header bounds
    # how much is collected to the driver even for a corrupt model.
    array_exprs = [
        f"if(size({column}) > {width_expr}, array(), {column}) AS {column}"
        for column in columns
    ]
    table = (
        params_df.selectExpr("tensor", "row_idx", *array_exprs)
        .limit(len(expected_rows) + 1)
        .toArrow()
    )
    stored_keys = list(zip(table["tensor"].to_pylist(), table["row_idx"].to_pylist()))
    if sorted(stored_keys) != sorted(row[:2] for row in expected_rows):
        raise ModelError(f"the stored rows do not match {shape}")

    state = np.zeros((len(STATE_COLUMNS), shape.n_parameters))
    index_by_key = {key: index for index, key in enumerate(stored_keys)}
    for (tensor, row_idx, length), start in zip(expected_rows, shape.row_offsets()):
        for vector, column in zip(state, columns):
            values = table[column][index_by_key[tensor, row_idx]].values
            if column != "weights":
                values = (
                    pa.repeat(0.0, length) if values is None else values.fill_null(0.0)
                )
            if values is None or len(values) != length:
                raise ModelError(
                    f"{column} of row {row_idx} of {tensor} is not {length} long"
                )
            vector[start : start + length] = values.to_numpy(zero_copy_only=False)
    if not np.isfinite(state).all():
        raise ModelError("the model has values that are not finite")
    return state
