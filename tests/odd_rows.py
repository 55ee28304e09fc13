"""Edge-case rows for every table. All rows, including the corrupted text, are synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
EARLY_TIMESTAMP = datetime(2025, 3, 2, 23, 59, 59, 999_999, tzinfo=UTC)
LATE_TIMESTAMP = datetime(2025, 3, 8, tzinfo=UTC)


def documents() -> list[tuple]:
    texts = [
        None,
        "",
        "\n",
        "...",
        "a b\n\t c. d?! 3.14",
        "one\r\n\r\ntwo\rthree\n\r",
        "\x00\x1f kept\u00a0\n\u2028inner\ttab  and <|endoftext|> stay in this sentence\x0c\n",
        "ends without a break \u2028",
    ]
    return [(-index - 1, text) for index, text in enumerate(texts)]


def corpus_lines() -> list[tuple]:
    files = {
        -1: [None, "", " \t "],
        -2: [
            "one two three",
            "",
            None,
            "four five six seven.\t.",
            "\teight? ! nine\u00a0",
            "3.14",
        ],
        -3: [
            "x" * 2000
            + " \U0001f600 e\u0301 <|endoftext|> \u2026 \u3002 \u2028 ends here."
        ],
        -4: ["?!."],
    }
    lines = [
        (file_id, line_no, text, LATE_TIMESTAMP if line_no == 3 else EARLY_TIMESTAMP)
        for file_id, texts in files.items()
        for line_no, text in enumerate(texts)
    ]
    # Sentences that span many blocks: one with no punctuation, and one with a word per block.
    lines += [
        (-5, line_no, f"w{line_no % 7}", EARLY_TIMESTAMP) for line_no in range(1300)
    ]
    sparse_texts = ["a", "", "b", None, "c", "d e", "f", "g.", ""]
    sparse_texts += ["h", ". i j k l m n o", "", "!", "p", ""]
    lines += [
        (-6, (index - 3) * 5_000_000, text, LATE_TIMESTAMP)
        for index, text in enumerate(sparse_texts)
    ]
    boundary_line_nos = -(2**63), 0, 2**63 - 1
    lines += [
        (2**63 - 1, line_no, "far apart words", EARLY_TIMESTAMP)
        for line_no in boundary_line_nos
    ]
    return lines + lines[:12] + [lines[-1]] * 40


def embedding_lines() -> list[tuple]:
    texts = [
        None,
        "   ",
        "\t",
        "no comma]",
        "900001,[1 2 3 4 5]",
        "900001,,[1 2 3 4 5",
        "900001,a,[1 2 3 4 5]\n",
        "900001 ,a,[1 2 3 4 5]",
        "\u0663,a,[1 2 3 4 5]",
        "1234567890,a,[1 2 3 4 5]",
        "900001\n,a,[1 2 3 4 5]",
        "900001,a,[1 2 3 4 1e999]",
        "900001,a,[1 2 3 4 5d]",
        "900001,a,[1 2 3 4 0x1p3]",
        "900001,a,[1 2 3 4 5\n]",
        "900001,a,[1\t2 3 4 5]",
        "900001,a,[1 2 NaN]",
        "900001,a,[]",
        "900001,a,[1 2 3 4 5 6]",
        "  000900001, a,[b],\n,[ +1. -.5  2E-3 0 -0.0 ]  ",
        "900001,later,[9 9 9 9 9]",
        "999999999,,,[1 2 3 4 5]",
    ]
    return [(index - len(texts), text) for index, text in enumerate(texts)]


def token_sequences() -> list[tuple]:
    token_lists = [
        None,
        [],
        [1],
        [5, 4, 3, 2, 1],
        [1, 2, 3, None, 5, 6, 7],
        [-1, 2, 3, 4, 5, 6, 7],
        [-7, 2, 3, 4, 5, 6, 7],
        [900001, 999999999, 2**31 - 1, 50255, 50256, 10000, 9016, 0],
        [172, 253, 246, 222, 172, 253, 188],
    ]
    feeds = [None, "", "Odd"]
    sequences = [
        (-i - 1, feeds[i % 3], tokens, EARLY_TIMESTAMP)
        for i, tokens in enumerate(token_lists)
    ]
    return sequences * 2 + [(-99, "only empty", [], LATE_TIMESTAMP)]


def stored_examples() -> list[tuple]:
    rng = random.Random(1)

    def make_features(count: int = 25) -> list[float]:
        return [rng.gauss(0, 0.6) for _ in range(count)]

    invalid_examples = [
        (None, None),
        ([], 3),
        (make_features(24), -1),
        (make_features(25) + [NAN], 3),
        ([None] + make_features(24), None),
        (make_features(24) + [NAN], 3),
        ([-INF] + make_features(24), 3),
        (make_features(), None),
        (make_features(), 10_000),
        (make_features(), -1),
    ]
    isolated_timestamp = EARLY_TIMESTAMP - timedelta(days=9)
    examples = [
        (-i - 1, -1, *values, isolated_timestamp)
        for i, values in enumerate(invalid_examples)
    ]
    # Ids span the full int64 range and interleave across two shards.
    examples += [
        (
            rng.randrange(-(2**63), 2**63),
            -8 * (2 + i % 2),
            make_features(),
            9999 * (i % 2),
            LATE_TIMESTAMP,
        )
        for i in range(140)
    ]
    return examples + examples[5:15]


def prompts() -> list[tuple]:
    requests = [
        (None, -1),
        (None, None),
        ("", None),
        ("", 0),
        ("   ", 3),
        ("hello i am testing", None),
        ("hello i am testing", -2),
        (" hello  i am testing ", 0),
        ("First line.\r\nSecond line?\n", 12),
        ("it' \u00a0\x1f", 2),
        ("<|endoftext|> \U0001f600", 1),
    ]
    return [
        (-index - 1, *request, LATE_TIMESTAMP) for index, request in enumerate(requests)
    ] * 2


def _tiny_model_rows(name: str) -> list[tuple]:
    layout = [("w1", 0, 1), ("w1", 1, 1), ("b1", 0, 1), ("w2", 0, 3), ("b2", 0, 3)]
    return [
        (
            name,
            tensor,
            row_idx,
            [0.1 * (row_idx + 1)] * length,
            [-0.5] * length,
            [0.25] * length,
        )
        for tensor, row_idx, length in layout
    ]


def saved_models() -> list[tuple]:
    names = [
        "",
        "a/b=c %",
        "Current",
        "gap",
        "stray",
        "null weight",
        "odd moments",
        "no rows",
    ]
    return [(name, 2, 1, 3, 0.5, 7, LATE_TIMESTAMP) for name in names]


def model_params() -> list[tuple]:
    return [
        *_tiny_model_rows(""),
        *_tiny_model_rows("a/b=c %"),
        *_tiny_model_rows("Current"),
        *_tiny_model_rows("headless"),
        *_tiny_model_rows("gap")[1:],
        ("gap", "w1", 2, [1.0], None, None),
        *_tiny_model_rows("stray"),
        ("stray", "w3", 0, [], None, None),
        *_tiny_model_rows("null weight")[:-1],
        ("null weight", "b2", 0, [1.0, None, 1.0], None, None),
        *_tiny_model_rows("odd moments")[:-1],
        ("odd moments", "b2", 0, [1.0, 2.0, 3.0], [None, 1.0, 1.0, 1.0], [None]),
    ]


def training_steps() -> list[tuple]:
    # worker, step, attempt, epoch, round, rows, loss, milliseconds
    entries = [
        (0, 0, 0, 0, 0, 32, 9.0, 100),
        (0, 0, 2, 0, 0, 32, None, 50),
        (1, 0, 0, 0, 0, 8, 7.0, 150),
        (0, 1, 0, 0, 1, 0, 5.0, None),
        (0, 10, 0, 2, 2, 32, NAN, 10),
        (0, 10, 1, 2, 3, 16, 4.0, 10),
        (1, 10, 0, 3, 4, -4, 3.0, 0),
        (0, 20, 0, 4, 5, None, -INF, None),
    ]
    steps = []
    for index, (*keys, row_count, loss, wall_ms) in enumerate(entries):
        finished_at = EARLY_TIMESTAMP + timedelta(
            seconds=20 * index, microseconds=index % 2
        )
        steps.append(
            (
                -1,
                *keys,
                0.01 * (1 + keys[2]),
                row_count,
                loss,
                wall_ms,
                finished_at,
                LATE_TIMESTAMP,
            )
        )
    return steps + steps[:3]


def replica_params() -> list[tuple]:
    # round, worker, weights, first moments, second moments
    entries = [
        (0, 0, [1.0, 2.0], [1.0, 1.0, 1.0, 1.0], None),
        (0, 1, [3.0, 6.0, NAN], [NAN], [None, 4.0]),
        (0, 2, None, [5.0, 5.0], [2.0]),
        (0, 3, [], None, None),
        (0, 4, [INF, None], None, None),
        (1, 0, [0.1, 0.7], None, [0.3, 0.3]),
        (2, 0, None, [1.0], None),
    ]
    return [
        (-1, round_no, worker, "w1", 0, *arrays)
        for round_no, worker, *arrays in entries
    ] * 2


BUILDERS = [
    documents,
    corpus_lines,
    embedding_lines,
    token_sequences,
    stored_examples,
    prompts,
    saved_models,
    model_params,
    training_steps,
    replica_params,
]


def write_tables_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy each table, adding its edge-case rows and randomizing the row order."""
    for builder in BUILDERS:
        name = f"{builder.__name__}.parquet"
        source_table = pq.read_table(source_dir / name)
        edge_case_rows = [
            dict(zip(source_table.column_names, row)) for row in builder()
        ]
        table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(edge_case_rows, source_table.schema)]
        )
        permutation = random.Random(0).sample(range(len(table)), len(table))
        pq.write_table(table.take(permutation), target_dir / name)


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the model tables in full and write every other table empty, with the same schema."""
    for builder in BUILDERS:
        name = f"{builder.__name__}.parquet"
        source_table = pq.read_table(source_dir / name)
        pq.write_table(
            (
                source_table
                if builder in (saved_models, model_params)
                else source_table[:0]
            ),
            target_dir / name,
        )
