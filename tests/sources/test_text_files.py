import gzip

import pytest

from tests import small
from tests.support import assert_rows_equal, get_executed_plan, create_df, rows
from tokenloom.operators.lookup import (
    DEFAULT_BROADCAST_LIMIT_BYTES,
    BROADCAST_LIMIT_SETTING,
)
from tokenloom.sources import text_files
from tokenloom.sources.tables import read_table


@pytest.mark.parametrize("split_bytes", [97, 2**27])
def test_line_numbers_are_independent_of_input_splits(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 1)
    long_file_lines = [" é\f\u2028x" * (i % 4) for i in range(150)]
    long_file_lines += ["y" * 300, "same", "same"]
    (tmp_path / "long.txt").write_text("\n".join(long_file_lines) + "\n")
    (tmp_path / "inner").mkdir()
    # The invalid UTF-8 byte is synthetic test data.
    (tmp_path / "inner" / "breaks.txt").write_bytes(b"a\r\nb\rc\n\nbad \xff byte")
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"p\nq\n"))
    expected_by_file = {
        "long.txt": long_file_lines,
        "breaks.txt": ["a", "b", "c", "", "bad \ufffd byte"],
        "packed.gz": ["p", "q"],
    }
    lines_df = text_files.read_text_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines_df.selectExpr("substring_index(path, '/', -1)", "line_no", "line_text"),
        [
            (name, *line)
            for name, file_lines in expected_by_file.items()
            for line in enumerate(file_lines)
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT_BYTES, 0])
def test_line_numbering_stores_only_offsets_and_is_stable_across_reads(
    spark, configure, scratch_dir, tmp_path, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.files.openCostInBytes", 1)
    line_counts = [3000, 0, *range(1, 20)]
    for file_no, n_lines in enumerate(line_counts):
        (tmp_path / f"{file_no}.txt").write_text(
            "".join(f"{line_no}\n" for line_no in range(n_lines))
        )
    lines_df = text_files.read_text_lines(spark, str(tmp_path))
    [offsets_df] = (
        spark.read.parquet(f"{subdir}/data") for subdir in scratch_dir.iterdir()
    )
    assert (
        "line_text" not in offsets_df.columns
        and len(line_counts) < offsets_df.count() < 100
    )
    assert ("Exchange hashpartitioning" in get_executed_plan(lines_df)) == (
        not broadcast_limit
    )

    # Simulate a cluster resize, then reuse the DataFrame in different query plans.
    configure("spark.sql.files.minPartitionNum", 3)
    configure("spark.sql.files.maxPartitionBytes", 1000)
    expected = [
        (line_no, str(line_no)) for n_lines in line_counts for line_no in range(n_lines)
    ]
    assert_rows_equal(lines_df.union(lines_df).coalesce(1).drop("path"), expected * 2)
    assert_rows_equal(
        lines_df.filter("path LIKE '%/0.txt'").drop("path"), expected[:3000]
    )


def test_read_fails_if_file_changes_after_line_count(spark, tmp_path):
    (tmp_path / "text").write_text("one\ntwo\n")
    lines_df = text_files.read_text_lines(spark, str(tmp_path))
    (tmp_path / "text").write_text("1\n2\n3\n4\n")
    with pytest.raises(Exception, match="has changed since"):
        lines_df.collect()


def test_read_corpus_accepts_text_files_and_line_or_document_tables(spark, tmp_path):
    expected = [(0, "one"), (1, "two")]
    (tmp_path / "text").write_text("one\ntwo\n")
    create_df(
        spark, [(5, *line) for line in expected], small.LINES_SCHEMA
    ).write.parquet(f"{tmp_path}/lines")
    documents_df = create_df(spark, [(5, "one\ntwo")], "doc_id int, text string")
    documents_df.write.parquet(f"{tmp_path}/documents")
    for name in ("text", "lines", "documents"):
        corpus_df = text_files.read_corpus(spark, f"{tmp_path}/{name}")
        assert [dtype for _, dtype in corpus_df.dtypes] == [
            "bigint",
            "bigint",
            "string",
        ]
        assert_rows_equal(corpus_df.drop("file_id"), expected)


def test_file_ids_are_independent_of_corpus_root(spark, tmp_path):
    results = []
    for root, pattern in (
        (tmp_path / "here", ""),
        (tmp_path / "over there" / "deeper", "/*"),
    ):
        for name in ("a.txt", "inner/a.txt"):
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_text(name)
        results.append(
            set(rows(text_files.read_corpus(spark, f"{root}{pattern}").drop("line_no")))
        )
        assert_rows_equal(
            text_files.list_corpus_files(spark, f"{root}{pattern}"), results[-1]
        )
    assert results[0] == results[1] and len(dict(results[0])) == 2


def test_embedding_lines_are_numbered_consecutively_in_filename_order(spark, tmp_path):
    (tmp_path / "part-1").write_text("c\n")
    (tmp_path / "part-0").write_text("a\nb\n")
    (tmp_path / "notes").write_text("not an embedding\n")
    lines_df = text_files.read_embedding_lines(spark, f"{tmp_path}/part-*")
    assert sorted(rows(lines_df)) == list(enumerate("abc"))


def test_read_table_fails_on_missing_columns(spark, tmp_path):
    small.examples(spark, 3).drop("label").write.parquet(
        f"{tmp_path}/stored_examples.parquet"
    )
    with pytest.raises(ValueError, match="label, exported_at"):
        read_table(spark, tmp_path, "stored_examples")
