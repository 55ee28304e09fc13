"""Command-line interface for building training sets, training models and generating text.

``data``, ``model`` and ``generate`` run those three stages. ``embed`` creates the embedding file
they need, and ``compact`` merges the small files left by incremental appends. The commands share
state only through storage, so each can run in its own Spark application.
"""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import SparkSession

from tokenloom.plans.compaction import run_compact_job
from tokenloom.plans.dataset import run_data_job
from tokenloom.plans.generation import PROMPT_SCHEMA, RESULT_FORMATS, run_generate_job
from tokenloom.plans.training import REPORT_FILE, run_model_job
from tokenloom.plans.vectors import run_embed_job
from tokenloom.runtime import create_local_df
from tokenloom.settings import (
    FILL_MODES,
    DEFAULT_MAX_NEW_TOKENS,
    DEFAULT_RETAINED_CHECKPOINTS,
    PLAIN_STYLE,
    DEFAULT_STORED_BATCH_SIZE,
    TRAINING_STYLE,
    ExampleFormat,
    TrainingSettings,
    VectorSettings,
)
from tokenloom.sources.commits import resolve_current_path

Settings = TypeVar("Settings", ExampleFormat, TrainingSettings, VectorSettings)

# The ExampleFormat fields that determine the contents of an embedding file.
_TOKEN_SETTINGS = ("vocabulary", "split_pattern", "embedding_width", "fill_seed")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Print an error and exit with status 2 on invalid arguments or input."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tokenloom").setLevel(logging.INFO)
    try:
        args.run(args)
    except ValueError as exc:
        parser.exit(2, f"{parser.prog} {args.command}: error: {exc}\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tokenloom", description="Next-token models on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    embed = subparsers.add_parser("embed", help="learn an embedding file from a corpus")
    embed.set_defaults(run=_run_embed)
    embed.add_argument(
        "corpus", help="text files, or a Parquet table of lines or of documents"
    )
    embed.add_argument("output", help="where the embedding file is stored")
    _add_settings_arguments(embed, ExampleFormat, "tokens", _TOKEN_SETTINGS)
    _add_settings_arguments(embed, VectorSettings, "learning")

    data = subparsers.add_parser(
        "data", help="turn a corpus into a stored training set"
    )
    data.set_defaults(run=_data)
    data.add_argument(
        "corpus", help="text files, or a Parquet table of lines or of documents"
    )
    _add_embedding_arguments(data)
    data.add_argument("output", help="where the training set is stored")
    data.add_argument(
        "--batch-size",
        type=int,
        default=DEFAULT_STORED_BATCH_SIZE,
        help="rows per batch",
    )
    data.add_argument(
        "--parts", type=int, default=1, help="units in which the set is committed"
    )
    data.add_argument(
        "--resume", action="store_true", help="continue a build that stopped"
    )
    _add_settings_arguments(data, ExampleFormat, "example format")

    compact = subparsers.add_parser(
        "compact", help="merge a set's small deliveries into few files"
    )
    compact.set_defaults(run=_run_compact)
    compact.add_argument("examples", help="a training set")

    model = subparsers.add_parser(
        "model", help="train a model and write it with its report"
    )
    model.set_defaults(run=_run_model)
    model.add_argument(
        "examples", help="a training set, or a Parquet table of examples"
    )
    model.add_argument("model", help="where the model is stored")
    model.add_argument("report", help="where the report is stored")
    model.add_argument(
        "--progress", help="where to keep the state, so that a rerun can continue"
    )
    model.add_argument(
        "--keep-states",
        type=int,
        default=DEFAULT_RETAINED_CHECKPOINTS,
        help="how many stay there",
    )
    model.add_argument(
        "--input-size", type=int, help="features in a row of a plain table"
    )
    model.add_argument("--class-count", type=int, help="label classes of a plain table")
    _add_settings_arguments(model, TrainingSettings, "training settings")

    generate = subparsers.add_parser(
        "generate", help="continue prompts with a stored model"
    )
    generate.set_defaults(run=_run_generate)
    generate.add_argument("model", help="a stored model")
    _add_embedding_arguments(generate)
    generate.add_argument("output", help="where the results are stored")
    prompt_group = generate.add_mutually_exclusive_group(required=True)
    prompt_group.add_argument(
        "--prompts", help="a Parquet table of prompt_id and prompt"
    )
    prompt_group.add_argument(
        "--prompt", help="a single text; its result is also printed"
    )
    generate.add_argument(
        "--model-name", help="which model, if the location holds several"
    )
    generate.add_argument(
        "--tokens", type=int, default=DEFAULT_MAX_NEW_TOKENS, help="how many to add"
    )
    generate.add_argument(
        "--aligned", action="store_true", help="prepare prompts as in training"
    )
    generate.add_argument(
        "--format", choices=RESULT_FORMATS, default="json", help="of the results"
    )
    generate.add_argument(
        "--fill", choices=FILL_MODES, help="how missing embeddings are drawn"
    )
    generate.add_argument(
        "--fill-seed", type=int, help="their seed; both default to the model's"
    )
    return parser


def _run_embed(args: argparse.Namespace) -> None:
    fmt = _read_settings(args, ExampleFormat)
    settings = _read_settings(args, VectorSettings)
    tokens_df = run_embed_job(
        _get_spark_session("embed"), args.corpus, args.output, fmt, settings
    )
    print(f"embedding file with {tokens_df.count()} tokens: {args.output}")


def _data(args: argparse.Namespace) -> None:
    fmt = _read_settings(args, ExampleFormat)
    spark = _get_spark_session("data")
    run_data_job(
        spark,
        args.corpus,
        args.embeddings,
        args.output,
        fmt,
        strict=args.strict,
        batch_size=args.batch_size,
        parts=args.parts,
        resume=args.resume,
    )
    print(f"training set: {args.output}")


def _run_compact(args: argparse.Namespace) -> None:
    for obsolete_dir in run_compact_job(_get_spark_session("compact"), args.examples):
        print(f"no longer needed: {obsolete_dir}")
    print(f"training set: {args.examples}")


def _run_model(args: argparse.Namespace) -> None:
    settings = _read_settings(args, TrainingSettings)
    spark = _get_spark_session("model")
    metrics = run_model_job(
        spark,
        args.examples,
        args.model,
        args.report,
        settings,
        args.progress,
        input_size=args.input_size,
        class_count=args.class_count,
        keep_states=args.keep_states,
    )
    print(f"loss {metrics['loss']:.4f}, accuracy {metrics['accuracy']:.4f}")
    print(f"report: {resolve_current_path(spark, args.report, REPORT_FILE)}")


def _run_generate(args: argparse.Namespace) -> None:
    spark = _get_spark_session("generate")
    prompts = args.prompts
    if args.prompt is not None:
        prompts = create_local_df(
            spark, [{"prompt_id": 0, "prompt": args.prompt}], PROMPT_SCHEMA
        )
    results_df = run_generate_job(
        spark,
        args.model,
        args.embeddings,
        prompts,
        args.output,
        model_name=args.model_name,
        n_tokens=args.tokens,
        style=TRAINING_STYLE if args.aligned else PLAIN_STYLE,
        result_format=args.format,
        strict=args.strict,
        fill=args.fill,
        fill_seed=args.fill_seed,
    )
    if args.prompt is not None:
        print(*(row.result for row in results_df.collect()), sep="\n")
    print(f"results: {resolve_current_path(spark, args.output)}")


def _get_spark_session(command: str) -> SparkSession:
    return SparkSession.builder.appName(f"tokenloom {command}").getOrCreate()


def _add_embedding_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "embeddings", help="the embedding file, as text or a table of lines"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a bad embedding line"
    )


def _add_settings_arguments(
    parser: argparse.ArgumentParser,
    settings: type[Settings],
    title: str,
    include: Sequence[str] = (),
) -> None:
    """Add a CLI option for each field of a settings class, limited to ``include`` if given."""
    group = parser.add_argument_group(title)
    for field in (
        field for field in fields(settings) if not include or field.name in include
    ):
        has_default = field.default not in (None, "")
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=int if field.default is None else type(field.default),
            default=field.default,
            help=field.metadata["meaning"]
            + (" (default: %(default)s)" if has_default else ""),
        )


def _read_settings(args: argparse.Namespace, settings: type[Settings]) -> Settings:
    field_names = [field.name for field in fields(settings) if field.name in args]
    return settings(**{name: getattr(args, name) for name in field_names})
