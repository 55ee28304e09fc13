"""Build sentences and training examples incrementally from streaming text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tokenloom.operators.embeddings import Embeddings
from tokenloom.operators.examples import checksum_aggregates
from tokenloom.operators.windows import sliding_windows, valid_sequences
from tokenloom.runtime import materialize, scratch_scope
from tokenloom.sources.commits import COMPACTION_THRESHOLD
from tokenloom.sources.sentence_store import SentenceStore
from tokenloom.sources.training_sets import TrainingSet
from tokenloom.streaming.sinks import start_sink

# How long files replaced by compaction are retained for readers that started before it.
READER_GRACE_SECONDS = 24 * 3600


def maintain_sentences(
    lines: DataFrame, location: str, available_now: bool = False
) -> StreamingQuery:
    """Merge a stream of lines into the ``SentenceStore`` at ``location``.

    The store also persists the lines, so the query itself is stateless.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        SentenceStore(batch.sparkSession, location).merge(batch, batch_id=batch_id)

    return start_sink(lines, location, merge_batch, available_now)


def read_sentences(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored sentences for all lines ingested so far."""
    return SentenceStore(spark, location).read()


def append_examples(
    sequences: DataFrame,
    embeddings: Embeddings,
    location: str,
    available_now: bool = False,
    compaction_threshold: int = COMPACTION_THRESHOLD,
    grace_seconds: float = READER_GRACE_SECONDS,
) -> StreamingQuery:
    """Append the examples for each streamed ``(seq_id, tokens)`` row to ``location`` exactly once.

    The output is a regular ``TrainingSet`` that can be used for training at any time. Micro-batches
    of similar size are compacted once ``compaction_threshold`` of them accumulate, so readers open
    few directories however long the stream runs. Files written by this run and later replaced by
    compaction are deleted after ``grace_seconds``.
    """
    training_set = TrainingSet(sequences.sparkSession, location)
    materialized_embeddings = embeddings.materialized()
    if not training_set.last_build():
        inputs = {"embeddings": materialized_embeddings.checksum}
        training_set.create(
            materialized_embeddings.fmt, "seq_id bigint, pos int", inputs=inputs
        )
    build = training_set.last_build()
    materialized_embeddings.require_format(build.fmt)
    if build.keys != ["seq_id", "pos"]:
        raise ValueError(
            f"the training set at {location} was not made from token sequences"
        )
    build.require_inputs(embeddings=materialized_embeddings.checksum)

    @scratch_scope()
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not materialized_embeddings.lookup.is_small:
            # The hot/cold skew join rescans its input, but state must be updated only once.
            batch = materialize(batch, "sequences")
        windows = sliding_windows(batch, ["seq_id"], materialized_embeddings.fmt.window)
        training_set.add(
            materialized_embeddings.examples(windows, build.keys), batch_id=batch_id
        )
        training_set.compact(compaction_threshold)
        training_set.remove_replaced(grace_seconds)

    return start_sink(valid_sequences(sequences), location, append_batch, available_now)


def read_sequence_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return example counts and checksums per ``seq_id`` for the output of ``append_examples``."""
    training_set = TrainingSet(spark, location)
    checksums = checksum_aggregates(training_set.finished_build().fmt)
    return (
        training_set.read()
        .groupBy("seq_id")
        .agg(expr("count(*) AS n_examples"), *checksums)
    )
