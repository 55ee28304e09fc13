"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

Each page is converted to a stream of tag and word tokens. The streams of a host are concatenated,
and a suffix array finds the long substrings shared by distinct pages: the host's *template*. Blocks
covered by the template are dropped and unique runs are kept. Markup heuristics are applied last, to
catch boilerplate that does not repeat: ads, comments and menus that differ from page to page.

Large hosts are split into shards, each with its own suffix array. A substring that occurs in a given
fraction of a host's pages occurs in at least that fraction of some shard (Savasere, Omiecinski and
Navathe, 1995). Shards therefore only generate candidate repeats, whose support is then counted over
the whole host. Shard size does not affect the result.
"""

import math
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)
from pyspark.sql.types import StringType
from xxhash import xxh3_64_intdigest

from tokenloom.llm.frames import valid_utf8_text
from tokenloom.llm.kernels import arrays
from tokenloom.llm.kernels.markup import Block, Zone, text_blocks
from tokenloom.llm.kernels.page_streams import PageStreams, stream_of
from tokenloom.operators.lookup import Lookup, fits_broadcast
from tokenloom.runtime import (
    Batches,
    map_batches,
    materialize_with_metrics,
    get_num_partitions,
)
from tokenloom.settings import require_at_least

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_MARKUP_PATTERN = r"(?is)<script\b.*?(?:</script|\z)|<!--.*?(?:-->|\z)|<[^>]*+>?"
# Shards must be large enough for a repeat at the lowest threshold to occur on this many pages. In
# much smaller shards, every substring would meet the threshold and become a candidate.
_SHARD_SUPPORT = 4
# Upper bound on the mean text size per task, even if the session has few shuffle partitions.
_TASK_BYTES = 128 * 2**20
# An article or main element with less than this fraction of a page's non-template text is a teaser.
_MIN_ZONE_RATIO = 0.2


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying repeated text as part of a host's template.

    Attributes:
        min_tokens: minimum length of a repeated substring, in tags and words.
        min_pages, min_share: minimum number and fraction of the host's distinct pages containing it.
        prose_share: minimum fraction for paragraphs and headings, since quotations also repeat.
        article_pages, article_share: thresholds for text inside an article element.
        min_coverage: fraction of a block's words that repeats must cover for it to be dropped.
        shard_pages, shard_bytes: target maximum of distinct pages and text bytes per shard.
    """

    min_tokens: int = 8
    min_pages: int = 3
    min_share: float = 0.01
    prose_share: float = 0.1
    article_pages: int = 8
    article_share: float = 0.8
    min_coverage: float = 0.7
    shard_pages: int = 1024
    shard_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        require_at_least(1, min_tokens=self.min_tokens, shard_bytes=self.shard_bytes)
        require_at_least(2, min_pages=self.min_pages, shard_pages=self.shard_pages)
        require_at_least(self.min_pages, article_pages=self.article_pages)
        if not 0 < self.min_share <= self.prose_share <= self.article_share:
            raise ValueError(
                "min_share, prose_share and article_share must be positive and ascend"
            )


DEFAULT_RULES = TemplateRules()


class _RepeatLevel(IntEnum):
    """The highest of the three ``TemplateRules`` thresholds that a repeat meets."""

    UNIQUE = 0
    RARE = 1
    COMMON = 2
    EVERYWHERE = 3


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with a space in page order. Long pages are never truncated.

    Null or empty HTML and boilerplate-only pages produce empty text. A page whose URL is null or
    has no host is not compared with other pages. Duplicate pages are counted once, but each gets an
    output row. Other columns are ignored, and empty input produces empty output.
    """
    hostname = nullif(
        regexp_extract(lower(valid_utf8_text("url")), _HOST_PATTERN, 1), lit("")
    )
    rows = pages.select(
        "page_id", "url", valid_utf8_text("html").alias("html"), hostname.alias("host")
    )
    rows = rows.withColumn("host", expr("nvl2(host, xxhash64(host), NULL)"))
    detected = _detect_templates(
        rows.filter("host IS NOT NULL").select("host", "html"), rules
    )
    templates, (n_windows,) = materialize_with_metrics(
        detected, "templates", "nvl(sum(size(template)), 0)"
    )
    # Window hashes include the host, so all templates can be broadcast as one list if it fits.
    if fits_broadcast(pages.sparkSession, n_windows):
        all_windows = _sort_template_windows(
            templates.toArrow()["template"].combine_chunks()
        )
        shared = pages.sparkSession.sparkContext.broadcast(all_windows)
    else:
        entry_bytes = 16 * templates.agg(F.max(F.size("template"))).first()[0]
        template_lookup = Lookup(templates, "host", value_bytes=entry_bytes)
        rows = template_lookup.join(rows, "host", ["page_id", "url"])
        shared = None
    schema = rows.select("page_id", "url").schema.add("text", StringType())
    return map_batches(
        rows, partial(_extract_batches, shared=shared, rules=rules), schema
    )


def _detect_templates(pages: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``template`` of each ``host``: its repeated windows and their ``_RepeatLevel``."""
    texts = pages.select(
        "host", regexp_replace("html", _MARKUP_PATTERN, "").alias("text")
    )
    digests = texts.selectExpr(
        "host", "xxhash64(text)", "octet_length(text) AS size"
    ).distinct()
    target_shards = (
        f"greatest(count(*) / {rules.shard_pages}, sum(size) / {rules.shard_bytes})"
    )
    max_shards = f"count(*) * {rules.min_share / _SHARD_SUPPORT}D"
    hosts = digests.groupBy("host").agg(
        expr(f"least(ceil({target_shards}), floor({max_shards})) AS shards"),
        F.sum("size").alias("size"),
    )
    large_hosts, (n_large, total_bytes) = materialize_with_metrics(
        hosts, "hosts", "count_if(shards > 1)", "nvl(sum(size), 0)", keep="shards > 1"
    )
    with_shards = Lookup.sized(large_hosts.drop("size"), "host", n_large).join(
        pages, "host", ["html"]
    )
    schema = "host long, shards long, page long, stream string"
    streams = map_batches(
        with_shards.fillna({"shards": 1}), _deduplicate_streams, schema
    )
    # A task loads one ``part`` into memory at a time: a few shards of large hosts, or many small hosts.
    n_tasks = max(
        get_num_partitions(pages.sparkSession), math.ceil(total_bytes / _TASK_BYTES)
    )
    part_expr = f"pmod(xxhash64(host, shard), {max(2 * n_tasks, math.ceil(total_bytes / rules.shard_bytes))})"
    sharded = streams.selectExpr(
        "*", "pmod(page, shards) AS shard", f"{part_expr} AS part"
    )
    # Candidate generation and support counting both reuse this shuffle.
    grouped = sharded.repartition(n_tasks, "part").groupBy("part")
    candidates = (
        grouped.applyInArrow(
            lambda group: _find_candidate_repeats(group, rules),
            "host long, shards long, window long",
        )
        .groupBy("host", "shards")
        .agg(collect_set("window").alias("windows"))
        .withColumn(
            "parts", expr(f"transform(sequence(0, shards - 1), shard -> {part_expr})")
        )
        .selectExpr("host", "windows", "explode(array_distinct(parts)) AS part")
    )
    counts = grouped.cogroup(
        candidates.repartition(n_tasks, "part").groupBy("part")
    ).applyInArrow(
        lambda left, right: _count_candidate_support(left, right, rules),
        "host long, window long, n_pages long",
    )
    thresholds = [
        (rules.min_pages, rules.min_share),
        (rules.min_pages, rules.prose_share),
        (rules.article_pages, rules.article_share),
    ]
    checks = (
        f"int(it.n_pages >= greatest({count}, {share} * total))"
        for count, share in thresholds
    )
    levels_expr = (
        f"transform(repeats, it -> struct(it.window, {' + '.join(checks)} AS spread))"
    )
    return (
        counts.groupBy("host", "window")
        .agg(F.sum("n_pages").alias("n_pages"))
        .groupBy("host")
        .agg(
            F.max("n_pages").alias("total"),
            expr(
                "collect_list((window, n_pages)) FILTER (WHERE window IS NOT NULL) AS repeats"
            ),
        )
        .selectExpr("host", f"filter({levels_expr}, it -> it.spread > 0) AS template")
        .filter("size(template) > 0")
    )


def _deduplicate_streams(batches: Batches) -> Batches:
    """Deduplicate pages within a task, so that a heavily duplicated page does not become a hot key.

    Pages that differ only in scripts, comments or attributes are treated as duplicates.
    """
    seen: set[int] = set()
    for batch in arrays.slice_batches(batches, "html"):
        streams = [stream_of(text_blocks(html)) for html in batch["html"].to_pylist()]
        page_keys = (
            f"{host} {stream}"
            for host, stream in zip(batch["host"].to_pylist(), streams)
        )
        page_hashes = [xxh3_64_intdigest(key.encode()) >> 1 for key in page_keys]
        new_pages = {
            page_hash: i
            for i, page_hash in enumerate(page_hashes)
            if page_hash not in seen
        }
        seen.update(new_pages)
        columns = [
            batch["host"],
            batch["shards"],
            page_hashes,
            pa.array(streams, pa.string()),
        ]
        stream_batch = pa.record_batch(columns, ["host", "shards", "page", "stream"])
        yield stream_batch.take(pa.array(new_pages.values(), pa.int64()))


def _distinct_page_streams(pages: pa.Table) -> tuple[pa.Table, PageStreams]:
    pages = pages.take(np.unique(pages["page"].to_numpy(), return_index=True)[1])
    return pages, PageStreams.of(
        pages["stream"].combine_chunks(), pages["host"].to_numpy()
    )


def _find_candidate_repeats(pages: pa.Table, rules: TemplateRules) -> pa.Table:
    """Return the repeats that meet the minimum support, scaled down to this ``part``."""
    pages, streams = _distinct_page_streams(pages)
    _, host_indices, page_counts = np.unique(
        pages["host"].to_numpy(), return_inverse=True, return_counts=True
    )
    n_shards = pages["shards"].to_numpy()
    min_support = np.maximum(
        rules.min_share * page_counts[host_indices], rules.min_pages / n_shards
    )
    windows, page_indices = streams.repeats(rules.min_tokens, min_support.round(6))
    return (
        pages.select(["host", "shards"])
        .take(page_indices)
        .append_column("window", [windows])
    )


def _count_candidate_support(
    pages: pa.Table, candidates: pa.Table, rules: TemplateRules
) -> pa.Table:
    """Count the pages in this ``part`` that contain each candidate window.

    Rows with a null window hold each host's total page count in this ``part``.
    """
    if not len(pages):
        return pa.table(
            dict.fromkeys(["host", "window", "n_pages"], pa.array([], pa.int64()))
        )
    pages, streams = _distinct_page_streams(pages)
    windows, offsets = arrays.flatten_lists(candidates["windows"].combine_chunks())
    order = np.argsort(windows.to_numpy())
    windows = windows.take(order)
    parent_indices = arrays.offsets_to_parent_indices(offsets)[order]
    hosts, host_sizes = np.unique(pages["host"].to_numpy(), return_counts=True)
    return pa.table(
        {
            "host": np.append(candidates["host"].to_numpy()[parent_indices], hosts),
            "window": pa.concat_arrays([windows, pa.nulls(len(hosts), pa.int64())]),
            "n_pages": np.append(
                streams.page_counts(windows.to_numpy(), rules.min_tokens), host_sizes
            ),
        }
    )


def _sort_template_windows(templates: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct windows of ``templates`` and their repeat levels."""
    windows, levels = (field.to_numpy() for field in templates.flatten().flatten())
    windows, first_indices = np.unique(windows, return_index=True)
    return windows, levels[first_indices].astype(np.int8)


def _extract_batches(
    batches: Batches, shared: Broadcast | None, rules: TemplateRules
) -> Batches:
    for batch in arrays.slice_batches(batches, "html"):
        pages = list(map(text_blocks, batch["html"].to_pylist()))
        hosts = batch["host"].fill_null(0).to_numpy()
        streams = PageStreams.of(pa.array(map(stream_of, pages), pa.string()), hosts)
        templates = (
            shared.value if shared else _sort_template_windows(batch["template"])
        )
        levels = iter(
            streams.block_levels(
                *templates, rules.min_tokens, rules.min_coverage
            ).tolist()
        )
        texts = [
            _select_main_text(blocks, list(islice(levels, len(blocks))))
            for blocks in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _select_main_text(blocks: list[Block], levels: list[int]) -> str:
    """Join the non-template blocks of the highest-priority zone that has enough text.

    A page with no such blocks is treated as republished content and retried with the allowed repeat
    level raised by one.
    """

    def get_content_blocks(tolerance: int) -> list[Block]:
        block_levels = zip(blocks, levels)
        non_template = (
            block
            for block, level in block_levels
            if level <= _max_repeat_level(block) + tolerance
        )
        return [block for block in non_template if block.zone >= Zone.UNMARKED]

    content_blocks = get_content_blocks(0) or get_content_blocks(1)
    zone_sizes = Counter()
    for block in content_blocks:
        zone_sizes[block.zone] += len(block.text)
    zones = [
        zone
        for zone, size in zone_sizes.items()
        if size >= _MIN_ZONE_RATIO * zone_sizes.total()
    ]
    return " ".join(block.text for block in content_blocks if block.zone == max(zones))


def _max_repeat_level(block: Block) -> _RepeatLevel:
    if block.zone == Zone.ARTICLE:
        return _RepeatLevel.COMMON
    return _RepeatLevel.RARE if block.is_prose else _RepeatLevel.UNIQUE
