"""Training data partitioned by averaging round, so each round reads only its own examples."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tokenloom.filesystem import OwnFolder
from tokenloom.operators.lookup import Lookup
from tokenloom.operators.numbering import number_in_key_order, number_in_random_order
from tokenloom.runtime import (
    checksum,
    create_scratch_folder,
    get_positive_int_conf,
    clone_session,
)
from tokenloom.settings import TrainingSettings

WORKERS_SETTING = "spark.tokenloom.trainingWorkers"

# Number of workers whose examples share a file within a round.
_WORKERS_PER_FILE = 512
_WORKER_EXAMPLES_SCHEMA = "worker int, place int, features array<double>, label int"

# Every averaging round uses the same fixed plan and shuffles one model per task. Clean up shuffle
# files without waiting for garbage collection, or a long run will fill the executors' disks.
_ROUND_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def resolve_worker_count(
    spark: SparkSession, settings: TrainingSettings, saved_workers: int | None = None
) -> TrainingSettings:
    """Return ``settings`` with the worker count resolved, independently of the training data.

    In order of precedence, use ``settings.workers``, ``saved_workers`` from a previous attempt of
    the same run, the session config, or the session's default parallelism.
    """
    default = get_positive_int_conf(
        spark, WORKERS_SETTING, spark.sparkContext.defaultParallelism
    )
    return replace(settings, workers=settings.workers or saved_workers or default)


@dataclass(frozen=True)
class Workload:
    """Examples assigned to workers and averaging rounds, in a scratch table partitioned by round.

    The table is written to storage, so it survives executor loss and need not fit in a cache. Use
    as a context manager to delete it after training. ``core_share`` is the fraction of cores a
    round uses. It determines the number of workers per task but does not affect their results.
    """

    spark: SparkSession
    folder: OwnFolder
    n_examples: int
    n_workers: int
    n_rounds: int
    n_rejected: int = 0
    core_share: float = 1

    @classmethod
    def shuffled(
        cls,
        examples: DataFrame,
        keys: Sequence[str],
        settings: TrainingSettings,
        valid_condition: str = "true",
    ) -> "Workload":
        """Assign examples to workers round-robin, in seeded random order of their unique ``keys``.

        Rows that fail the SQL predicate ``valid_condition`` are excluded and counted as rejected.
        """
        numbered, n_examples, n_rejected = number_in_random_order(
            examples, keys, settings.seed, "number", valid_condition
        )
        n_workers = resolve_worker_count(examples.sparkSession, settings).workers
        assigned = numbered.selectExpr(
            "*", f"number % {n_workers} AS worker", f"number div {n_workers} AS turn"
        )
        return replace(
            cls._store(assigned, n_examples, n_workers, settings), n_rejected=n_rejected
        )

    @classmethod
    def by_shard(cls, examples: DataFrame, settings: TrainingSettings) -> "Workload":
        """Assign one worker per ``shard_id``, with examples in ascending ``example_id`` order.

        Workers are numbered by descending shard size, so those still active in any round are
        evenly distributed across tasks.
        """
        projected = examples.select("shard_id", "example_id", "features", "label")
        numbered = number_in_key_order(projected, "shard_id", "example_id", "turn")
        sizes = numbered.groupBy("shard_id").agg(
            expr("struct(-count(*), shard_id) AS by_size")
        )
        shards = number_in_key_order(
            sizes.withColumn("all", lit(0)), "all", "by_size", "worker"
        )
        workers = shards.select("shard_id", "worker")
        n_workers = sizes.count()
        assigned = Lookup.sized(workers, "shard_id", n_workers).join(
            numbered, "shard_id", ["turn"]
        )
        repartitioned = assigned.repartition(
            expr(f"turn div {settings.rows_per_round}"),
            expr(f"worker div {_WORKERS_PER_FILE}"),
        )
        return cls._store(repartitioned, numbered.count(), n_workers, settings)

    @classmethod
    def _store(
        cls,
        assigned: DataFrame,
        n_examples: int,
        n_workers: int,
        settings: TrainingSettings,
    ) -> "Workload":
        folder = create_scratch_folder(assigned.sparkSession, "workload")
        table_path = folder / "examples"
        assigned.selectExpr(
            f"turn div {settings.rows_per_round} AS round_no",
            "int(worker) AS worker",
            f"int(turn % {settings.rows_per_round}) AS place",
            "features",
            "label",
        ).write.partitionBy("round_no").parquet(str(table_path))
        n_rounds = sum(
            name.startswith("round_no=") for name in table_path.child_names()
        )
        spark = clone_session(assigned.sparkSession, _ROUND_SPARK_CONF)
        return cls(spark, folder, n_examples, n_workers, n_rounds)

    def read_round(self, round_no: int, tasks: int, count: int = 1) -> DataFrame:
        """Read the examples for up to ``count`` rounds, starting at ``round_no``.

        Workers are distributed across ``tasks`` partitions, sorted by round, worker and position.
        """
        table_path = f"{self.folder}/examples"
        paths = [
            f"{table_path}/round_no={i}" for i in range(round_no, self.n_rounds)[:count]
        ]
        reader = self.spark.read.schema(
            f"{_WORKER_EXAMPLES_SCHEMA}, round_no int"
        ).option("basePath", table_path)
        repartitioned = reader.parquet(*paths).repartitionById(tasks, "worker")
        return repartitioned.sortWithinPartitions("round_no", "worker", "place")

    def read_all(self) -> DataFrame:
        """Read all examples, which are evenly mixed across the table's files."""
        return self.spark.read.schema(_WORKER_EXAMPLES_SCHEMA).parquet(
            f"{self.folder}/examples"
        )

    def checksum(self) -> str:
        """Return a checksum of the examples and their worker and step assignments."""
        return checksum(self.read_all())[1]

    def __enter__(self) -> "Workload":
        return self

    def __exit__(self, *_: object) -> None:
        self.folder.remove()
