"""The Parquet input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "corpus_lines": "file_id bigint, line_no bigint, line_text string, arrived_at timestamp",
    "embedding_lines": "line_no bigint, line_text string",
    "token_sequences": "seq_id bigint, feed string, tokens array<int>, created_at timestamp",
    "stored_examples": (
        "example_id bigint, shard_id bigint, features array<double>, label int, "
        "exported_at timestamp"
    ),
    "prompts": "prompt_id bigint, prompt string, n_tokens int, submitted_at timestamp",
    "saved_models": (
        "model_name string, input_size int, hidden_size int, class_count int, "
        "learning_rate double, adam_step bigint"
    ),
    "model_params": (
        "model_name string, tensor string, row_idx int, "
        "weights array<double>, adam_m array<double>, adam_v array<double>"
    ),
    "training_steps": (
        "run_id bigint, worker_no int, step_no bigint, attempt int, epoch_no int, round_no int, "
        "learning_rate double, batch_rows int, loss double, wall_ms bigint, finished_at timestamp"
    ),
    "replica_params": (
        "run_id bigint, round_no int, worker_no int, tensor string, row_idx int, "
        "weights array<double>, adam_m array<double>, adam_v array<double>"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``data_dir``."""
    return conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, name)), SCHEMAS[name]
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``, raising if ``df`` is missing any.

    Passing the schema to Spark's reader instead would silently fill a missing column with nulls.
    """
    target_schema = StructType.fromDDL(schema)
    if missing := [name for name in target_schema.names if name not in df.columns]:
        raise ValueError(f"the input lacks the columns {', '.join(missing)}")
    projected = df.select(*target_schema.names)
    # Even when the types match, `to` copies each array with a lambda, which has no codegen support.
    types_match = projected.schema.simpleString() == target_schema.simpleString()
    return projected if types_match else projected.to(target_schema)
