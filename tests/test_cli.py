"""End-to-end CLI tests on a corpus small enough for the model to memorize."""

import base64
import json
import logging
import os
import subprocess
import sys
from pathlib import Path

import pytest

import tokenloom
from tests import small
from tests.support import create_df
from tokenloom.cli import main
from tokenloom.sources.commits import COMMIT_MARKER_FILE
from tokenloom.sources.models import load_model

BUILD_COMMAND = (
    "data @corpus.txt @vectors.txt @set --window 2 --embedding-width 4 --class-count 99"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a directory with input text files and the training set and model built from them."""
    work_dir = tmp_path_factory.mktemp("commands")
    (work_dir / "corpus.txt").write_text("a b c d\n e f g h i.\n" * 60)
    (work_dir / "vectors.txt").write_text("id,word,vector\n64,a,[1 0 0 -1]\n")
    # Single-byte vocabulary in which each token ID equals its byte value.
    rank_lines = (
        b"%s %d\n" % (base64.b64encode(bytes([value])), value) for value in range(256)
    )
    (work_dir / "ranks").write_bytes(b"".join(rank_lines))
    run(work_dir, BUILD_COMMAND)
    run(
        work_dir,
        "model @set @model @report --hidden-size 8 --learning-rate 0.05 --workers 2",
    )
    return work_dir


def run(work_dir, command):
    """Run a CLI command, expanding each ``@name`` to a path under ``work_dir``."""
    main([arg.replace("@", f"{work_dir}/") for arg in command.split()])


def test_resume_writes_only_missing_outputs(folder):
    # Remove the last commit marker to simulate a build interrupted just before completion.
    (folder / "set" / "v000002" / COMMIT_MARKER_FILE).unlink()
    run(folder, f"{BUILD_COMMAND} --resume")
    run(folder, f"{BUILD_COMMAND} --resume")
    output_dirs = sorted(
        path.name for path in (folder / "set").glob("v*/*") if path.is_dir()
    )
    assert output_dirs == sorted(
        ["files", "staged", *["batches", "examples", "placements"] * 2]
    )


def test_learned_embeddings_work_with_other_commands(folder, capsys):
    run(folder, "embed @corpus.txt @learned --embedding-width 4")
    run(
        folder,
        f"{BUILD_COMMAND.replace('@vectors.txt @set', '@learned @learned-set')} --strict",
    )
    run(folder, "compact @learned-set")
    run(folder, "generate @model @learned @learned-results --prompt a --strict")
    stdout = capsys.readouterr().out
    assert "embedding file with 9 tokens" in stdout and "result: a " in stdout
    assert f"no longer needed: file:{folder}/learned-set/v000002/examples" in stdout
    assert (folder / "learned-set" / "v000002" / "examples").exists()


def test_report_contains_named_metrics(folder):
    lines = (
        (folder / "report" / "v000001" / "report.txt").read_text("utf-8").splitlines()
    )
    report = dict(line.split(": ") for line in lines)
    expected = {"n_examples": "420", "learning_rate": "0.05", "accuracy": "1.0"}
    assert expected.items() <= report.items()
    assert float(report["epoch_ms"]) > 0 and float(report["fit_ms"]) > 0
    assert float(report["training_loss"]) < float(report["loss_at_step_0"])


def test_generate_runs_in_new_process_from_saved_files(folder):
    args = [
        "generate",
        "model",
        "vectors.txt",
        "single",
        "--prompt",
        "a b",
        "--aligned",
    ]
    # Only the new driver process can import the package, so it must ship it to its workers.
    path_setup = (
        f"import sys; sys.path.append({str(Path(tokenloom.__path__[0]).parent)!r}); "
    )
    result = subprocess.run(
        [
            sys.executable,
            "-c",
            f"{path_setup}from tokenloom.cli import main; main({args!r})",
        ],
        cwd=folder,
        env={
            **os.environ,
            "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
        },
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert "result: a b c d e f g\n" in result.stdout, result.stderr


def test_generate_completes_prompts_from_table(spark, folder):
    prompts_df = create_df(
        spark, [(4, "c\nd"), (9, None)], "prompt_id long, prompt string"
    )
    prompts_df.write.parquet(f"{folder}/prompts")
    run(
        folder,
        "generate @model @vectors.txt @results --prompts @prompts --tokens 2 --aligned",
    )
    part_files = (folder / "results" / "v000001").rglob("part-*")
    results = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert {row["prompt_id"]: row["result"] for row in results} == {
        4: "result: c\nd e f",
        9: None,
    }


def test_logs_loss_during_training(folder, caplog):
    with caplog.at_level(logging.INFO, "tokenloom"):
        run(folder, "model @set @other-model @other-report --epochs 1 --workers 1")
    steps = [
        record.args[0] for record in caplog.records if record.msg.startswith("step")
    ]
    assert steps == [0, 10]


def test_commands_use_custom_rank_file_and_detect_changes(folder, capsys):
    (folder / "own").write_bytes((folder / "ranks").read_bytes())
    format_options = (
        r"--window 2 --embedding-width 4 --class-count 128 --split-pattern \S+|\s"
    )
    run(
        folder,
        f"data @corpus.txt @vectors.txt @own-set --vocabulary @own {format_options}",
    )
    run(
        folder, "model @own-set @own-model @own-report --learning-rate 0.05 --workers 1"
    )
    generate_command = (
        "generate @own-model @vectors.txt @own-results --prompt ab --tokens 2 --aligned"
    )
    run(folder, generate_command)
    [part_file] = [
        path for path in (folder / "own-results").rglob("part-*") if path.read_text()
    ]
    assert json.loads(part_file.read_text())["generated_ids"] == [ord("c"), ord("d")]

    (folder / "own").write_bytes((folder / "ranks").read_bytes() + b"YWI= 256\n")
    with pytest.raises(SystemExit):
        run(folder, generate_command)
    assert "has changed" in capsys.readouterr().err


def test_trains_on_plain_table_with_custom_input_size(spark, folder):
    small.examples(spark, 40).write.parquet(f"{folder}/table")
    run(
        folder,
        "model @table @narrow @narrow-report --input-size 4 --class-count 3 --epochs 1",
    )
    shape = load_model(spark, f"{folder}/narrow").shape
    assert (shape.input_size, shape.class_count) == (4, 3)
    n_rejected = sum(label == 3 for *_, label in small.make_learnable_examples(40))
    [report_path] = folder.glob("narrow-report/*/report.txt")
    assert f"n_rejected: {n_rejected}\n" in report_path.read_text()


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("", "required"),
        ("train @set @out", "invalid choice"),
        ("data @corpus.txt @out", "required"),
        ("data @absent @vectors.txt @out", "does not exist"),
        ("data @corpus.txt @vectors.txt @out --window 0", "window"),
        (
            "data @corpus.txt @vectors.txt @out --vocabulary unheard_of",
            "unknown vocabulary",
        ),
        ("data @corpus.txt @vectors.txt @out --strict", "line 0"),
        (
            "data @corpus.txt @vectors.txt @out --vocabulary @none --split-pattern .",
            "be read",
        ),
        (
            "data @corpus.txt @vectors.txt @out --vocabulary @corpus.txt --split-pattern .",
            "a rank",
        ),
        (
            "data @corpus.txt @vectors.txt @out --vocabulary @ranks --split-pattern (",
            "pattern",
        ),
        (
            "data @corpus.txt @vectors.txt @out --vocabulary @ranks --split-pattern a*",
            "pattern",
        ),
        ("embed @absent @out", "does not exist"),
        ("embed @corpus.txt @out --reach 0", "reach"),
        ("compact @corpus.txt", "missing or unfinished"),
        ("model @set @out @out", "overlaps"),
        ("model @set @out @out2 --progress @out3 --keep-states 0", "keep"),
        ("model @set @out @out2 --input-size 7", "has 8 inputs"),
        ("model @corpus.txt @out @out2 --input-size 0", "input_size"),
        ("model @set @out @out2 --learning-rate -1", "learning_rate"),
        ("generate @model @vectors.txt @out", "required"),
        ("generate @model @vectors.txt @out --prompt a --tokens -1", "n_tokens"),
        (
            "generate @model @vectors.txt @out --prompt a --model-name other",
            "no header",
        ),
    ],
)
def test_invalid_arguments_exit_before_writing_output(folder, capsys, line, message):
    with pytest.raises(SystemExit) as exc_info:
        run(folder, line)
    assert exc_info.value.code == 2 and message in capsys.readouterr().err
    assert not (folder / "out").exists()
