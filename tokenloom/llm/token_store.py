"""Store a corpus as token ids in compressed plane files, ordered by document id.

A store is a directory containing ``planes/``, with one file per range of document ids (see
``kernels.planes``), and the Parquet table ``documents``, which indexes each document's location.
Every task attempt writes a uniquely named file, and the table only references files from committed
attempts, so losing an executor cannot corrupt a store.
"""

import json
import re
import uuid
from functools import lru_cache
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tokenloom.filesystem import HadoopPath
from tokenloom.llm.frames import valid_utf8_text
from tokenloom.llm.kernels import arrays
from tokenloom.llm.kernels.chunks import ENCODE_BYTES, ChunkEncoder
from tokenloom.llm.kernels.planes import PLANE_COUNTS, PlaneWriter, read_ids
from tokenloom.llm.task_files import create_file, open_file
from tokenloom.operators.numbering import exclusive_prefix_sum
from tokenloom.runtime import (
    Batches,
    map_batches,
    repartition_by_keys,
    get_num_partitions,
)
from tokenloom.settings import require_at_least, require_one_of

IDS_PER_BLOCK = 2**16

# Each row of ``documents`` describes a run of consecutive documents (a few megabytes of text).
_RUNS_SCHEMA = "shard int, file string, first long, n_ids long, doc_ids array<long>, lengths array<long>"
# Latin and Cyrillic characters that regex engines classify as letters in every Unicode version.
_PLAIN_WORD_PATTERN = re.compile(
    r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0400-\u0481]+"
)


def write_token_store(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    planes: str = "byte",
    block_ids: int = IDS_PER_BLOCK,
    shards: int | None = None,
) -> None:
    """Tokenize ``documents(doc_id, text)``, append ``end_id`` to each and write to ``location``.

    ``tokenizer_file`` is a ``tokenizers`` library file. No special tokens are added, and any that
    appear in the input are encoded as ordinary text. ``planes`` is ``byte`` or ``bit``. At most
    ``shards`` files are written, by default one per task. Fails if ``location`` already contains a
    store.

    Null or empty text is encoded as just the end id, and invalid UTF-8 is replaced with U+FFFD. A
    document may span any number of blocks. Null ids sort first. Rows with duplicate ids are all
    stored, ordered by text hash. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    shards = get_num_partitions(spark) if shards is None else shards
    require_one_of(list(PLANE_COUNTS), planes=planes)
    require_at_least(1, block_ids=block_ids, shards=shards)
    require_at_least(0, end_id=end_id)
    store_dir = str(HadoopPath(spark, location))
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def write_shard(batches: Batches) -> Batches:
        runs = arrays.slice_batches(batches, "text", ENCODE_BYTES)
        if (first_run := next(runs, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        file_name = f"{shard:06d}-{uuid.uuid4().hex}.planes"
        with create_file(f"{store_dir}/planes/{file_name}") as stream:
            writer = PlaneWriter(stream, block_ids, PLANE_COUNTS[planes])
            for run in chain([first_run], runs):
                ids, offsets = encode_with_eos(
                    run["text"], tokenizer_broadcast.value, end_id
                )
                run_offsets = np.array([0, len(run)])
                yield pa.record_batch(
                    {
                        "shard": pa.array([shard], pa.int32()),
                        "file": [file_name],
                        "first": [writer.id_count],
                        "n_ids": [len(ids)],
                        "doc_ids": arrays.list_array(run["doc_id"], run_offsets),
                        "lengths": arrays.list_array(np.diff(offsets), run_offsets),
                    }
                )
                writer.append(ids)
            writer.finish()

    texts = documents.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    # The last key is a salt that only splits exact duplicates, in case there are very many.
    salted = texts.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned = salted.repartitionByRange(shards, "doc_id", "tie", "origin")
    ordered = partitioned.sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    map_batches(ordered, write_shard, _RUNS_SCHEMA).write.parquet(
        f"{store_dir}/documents"
    )


def read_token_store(
    spark: SparkSession, location: str, packed: bool = False
) -> DataFrame:
    """Decode the plane files and return ``doc_id, start, n_tokens, ids`` for every document.

    ``start`` is the document's global token offset. ``ids`` includes the end id and is an array,
    or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    store_dir = str(HadoopPath(spark, location))

    def read_runs(batches: Batches) -> Batches:
        for run in (row for batch in batches for row in batch.to_struct_array()):
            lengths = run["lengths"].values
            run_start = run["first"].as_py()
            offsets = arrays.lengths_to_offsets(lengths.to_numpy())
            with open_file(f"{store_dir}/planes/{run['file'].as_py()}") as file:
                ids = read_ids(file, run_start, run_start + int(offsets[-1]))
            if packed:
                ids_column = arrays.binary_array(ids, offsets).cast(pa.binary())
            else:
                ids_column = arrays.list_array(ids.astype(np.int32), offsets)
            starts = offsets[:-1] + run_start + run["shard_start"].as_py()
            yield pa.record_batch(
                [run["doc_ids"].values, starts, lengths, ids_column],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    runs = spark.read.schema(_RUNS_SCHEMA).parquet(f"{store_dir}/documents")
    # One row per file, which keeps both the unpartitioned window and the broadcast small.
    shard_sizes = runs.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_start = exclusive_prefix_sum("size", Window.orderBy("shard"))
    runs_with_offsets = runs.join(
        broadcast(shard_sizes.select("shard", shard_start.alias("shard_start"))),
        "shard",
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        repartition_by_keys(runs_with_offsets, "shard", "first"), read_runs, schema
    )


def encode_with_eos(
    texts: pa.Array, tokenizer_json: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts, appending ``end_id`` to each, and return the flat ids and their offsets.

    ``tokenizer_json`` is the content of a tokenizer file.
    """
    ids, offsets = _load_encoder(tokenizer_json).encode(texts)
    return np.insert(ids.astype("<u4"), offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_json: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[str]) -> pa.Array:
        encoding = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1))
        return arrays.list_array(np.array(encoding.ids, np.int32), offsets)

    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        return ChunkEncoder(encode_chunks, by_words=False)
    tokenize_word = tokenizer.model.tokenize
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False)

    def encode_words(chunks: list[str]) -> pa.Array:
        # Plain words need no regex splitting, so pass them directly to the tokenizer's model.
        is_plain = np.fromiter(map(_PLAIN_WORD_PATTERN.fullmatch, chunks), bool)
        [(byte_text, _)] = byte_level.pre_tokenize_str(
            "!".join(["", *compress(chunks, is_plain), ""])
        )
        plain_ids = (
            [token.id for token in tokenize_word(word)]
            for word in byte_text.split("!")[1:-1]
        )
        other_ids = encode_chunks(list(compress(chunks, ~is_plain)))
        all_ids = pa.concat_arrays([other_ids, pa.array(plain_ids, other_ids.type)])
        return all_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    return ChunkEncoder(encode_words, by_words=True)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer's only preprocessing step is the byte-level regex split."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )
