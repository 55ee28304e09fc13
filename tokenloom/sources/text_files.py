"""Read the corpus and the embedding file as tables of numbered lines, from text or Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    regexp_replace,
    xxhash64,
)

from tokenloom.filesystem import HadoopPath
from tokenloom.functions.text import split_lines
from tokenloom.operators.lookup import fits_broadcast
from tokenloom.operators.numbering import ROW_INDEX_IN_PARTITION, exclusive_prefix_sum
from tokenloom.runtime import observe_metrics, create_scratch_path, clone_session
from tokenloom.sources.commits import resolve_current_path
from tokenloom.sources.tables import SCHEMAS, conform_to_schema

LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

_SPLIT_KEYS = ["path", "split_start"]
# Unless this is set, Spark sizes the splits by the number of cores, which may change at any time.
_MIN_PARTITIONS_CONF_KEY = "spark.sql.files.minPartitionNum"


def read_text_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a text file or a directory of text files as ``(path, line_no, line_text)``.

    Lines end at LF, CR or CRLF and are numbered consecutively from 0 in each file. Large files are
    read in parallel splits; line numbers do not depend on the split boundaries. Per-split line
    counts are computed eagerly. The text itself is neither materialized nor shuffled, and the
    reading job fails if a file is no longer consistent with its counts.
    """
    return _read_numbered_lines(spark, location, col("path"))


def read_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Read ``(file_id, line_no, line_text)`` from text files or a table of lines or documents.

    A text file's ID is a 64-bit hash of its relative path, so IDs are stable if the corpus moves.
    Each ``(doc_id, text)`` row is treated as one file.
    """
    if not HadoopPath(spark, location).holds_parquet():
        file_id = xxhash64(_to_relative_path(col("path"), spark, location)).alias(
            "file_id"
        )
        return read_text_lines(spark, location).select(file_id, "line_no", "line_text")
    df = spark.read.parquet(location)
    if "doc_id" in df.columns:
        lines = posexplode(split_lines(col("text"))).alias("line_no", "line_text")
        df = conform_to_schema(df, SCHEMAS["documents"]).select(
            col("doc_id").alias("file_id"), lines
        )
    return conform_to_schema(df, LINES_SCHEMA)


def list_corpus_files(spark: SparkSession, location: str) -> DataFrame | None:
    """Return ``(file_id, path)`` for the text files ``read_corpus`` reads, or None for Parquet."""
    if HadoopPath(spark, location).holds_parquet():
        return None
    files = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    path = _to_relative_path(col("_metadata.file_path"), spark, location)
    return files.select(xxhash64(path).alias("file_id"), path.alias("path"))


def read_embedding_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``(line_no, line_text)`` from a Parquet table, or from text files ordered by path.

    If ``location`` is an output of the ``embed`` command, read its current version.
    """
    location = resolve_current_path(spark, location)
    if HadoopPath(spark, location).holds_parquet():
        return conform_to_schema(
            spark.read.parquet(location), SCHEMAS["embedding_lines"]
        )
    return _read_numbered_lines(spark, location, lit("all files")).drop("path")


def _to_relative_path(uri: Column, spark: SparkSession, location: str) -> Column:
    """Strip the scheme, the host and the directories leading to ``location`` from a file URI."""
    depth = HadoopPath(spark, location).root_depth()
    return regexp_replace(uri, f"^[^/]*(?://[^/]*)?/(?:[^/]+/){{{depth}}}", "")


def _read_numbered_lines(
    spark: SparkSession, location: str, group_key: Column
) -> DataFrame:
    """Read ``(path, line_no, line_text)``, numbered from 0 across the files of each ``group_key``.

    A task always reads the same splits in the same order, so a line number is the row index within
    the partition plus a per-split offset. The scan uses a cloned session so that split settings
    cannot change between the count and a later read.
    """
    min_partitions = spark.conf.get(
        _MIN_PARTITIONS_CONF_KEY, str(spark.sparkContext.defaultParallelism)
    )
    scan_session = clone_session(spark, {_MIN_PARTITIONS_CONF_KEY: min_partitions})
    lines = scan_session.read.text(location, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        f"{ROW_INDEX_IN_PARTITION} AS place",
        "make_valid_utf8(value) AS line_text",
    )
    line_counts = lines.groupBy(*_SPLIT_KEYS).agg(
        expr("min(place) AS first_place"), expr("count(*) AS n_lines")
    )
    split_window = Window.partitionBy(group_key).orderBy(*_SPLIT_KEYS)
    offsets = line_counts.withColumn(
        "first_line", exclusive_prefix_sum("n_lines", split_window)
    )
    line_no = expr("""CASE
        WHEN place - first_place BETWEEN 0 AND n_lines - 1 THEN first_line + place - first_place
        ELSE raise_error(path || ' has changed since its lines were counted')
    END AS line_no""")
    joined = _materialize_splits(spark, offsets).join(lines, _SPLIT_KEYS, "right")
    return joined.select("path", line_no, "line_text")


def _materialize_splits(spark: SparkSession, splits: DataFrame) -> DataFrame:
    """Materialize the per-split rows in session ``spark``, with a broadcast hint if they fit."""
    location = create_scratch_path(spark, "line-offsets")
    observed, get_metrics = observe_metrics(
        splits, "count(*)", "nvl(max(octet_length(path)), 0)"
    )
    observed.write.parquet(location)
    n_splits, max_path_bytes = get_metrics()
    materialized = spark.read.schema(splits.schema).parquet(location)
    # The broadcast hash table stores the path twice: in the key and in the row.
    return (
        broadcast(materialized)
        if fits_broadcast(spark, n_splits, 2 * max_path_bytes)
        else materialized
    )
