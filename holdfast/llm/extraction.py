"""Main text extraction for web pages, based on removing boilerplate repeated across each host."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from holdfast.llm.corpus_counts import (
    MESSAGE_FIELDS,
    Request,
    aggregate_corpus_counts,
    build_messages,
    decode_replies,
    shard_count,
    assign_shards,
)
from holdfast.llm.frames import text_batch_slices
from holdfast.llm.html_blocks import IN_ARTICLE, Block, extract_blocks
from holdfast.llm.side_tables import materialize_compacted
from holdfast.llm.suffix_array import LongSubstrings
from holdfast.llm.words import word_hashes
from holdfast.operators.partitioning import lookup_join

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
BLOCKS_SCHEMA = "array<struct<text string, path long, depth int, declared int, is_title boolean, is_menu boolean, is_bare boolean>>"
_BLOCK_TYPES = (
    pa.string(),
    pa.int64(),
    pa.int32(),
    pa.int32(),
    pa.bool_(),
    pa.bool_(),
    pa.bool_(),
)

# An article with less than this fraction of non-template text is treated as a duplicate of other pages and kept whole.
MIN_UNIQUE_SHARE = 0.1
# Target page count and HTML bytes when hash-partitioning a host. Each partition builds its own suffix array.
PART_PAGES, PART_BYTES = 256, 8 * 1024**2
# Number of groups used to aggregate the template substrings proposed by a host's partitions.
PROPOSAL_GROUPS = 32
PROPOSAL_FIELDS = "host long, group long, key long, pages long"


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for detecting repeated and template blocks.

    A substring is long if it has at least `tokens` tokens or spans a whole block. A block is repeated if long
    substrings shared with other pages cover at least the fraction `coverage` of its words. It is part of the host's
    template if those substrings occur on at least the fraction `template_share` of pages (which must be 0.5 or
    more) and on at least `template_pages` pages.
    """

    tokens: int = 8
    coverage: float = 0.6
    template_share: float = 0.8
    template_pages: int = 5

    def __post_init__(self):
        if self.template_share < 0.5:
            raise ValueError("The template must be on at least half of the pages")


def extract_main_text(
    pages: DataFrame,
    config: RepetitionConfig = RepetitionConfig(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's id, URL, main `text` (blocks joined by blank lines), `n_chars` and `n_dropped`.

    Pages are parsed into blocks before any shuffle, discarding scripts and anything marked up as boilerplate. A
    suffix array over each host's token streams then finds blocks repeated across distinct pages; `n_dropped` counts
    the blocks removed in this step. The host's template is removed wherever it appears. The container with the most
    unique text is treated as the article, and keeps even passages quoted by some other pages. Other containers keep
    their unique text, regardless of position, if any of it is in a paragraph, heading or list. Containers with only
    bare text, such as unlabelled ads, must be adjacent to such text or to the article, and must be nested deeper
    than the article if it contains its own title.

    Large hosts are split into partitions, and counts are summed across them for every substring that can affect
    whether a block is kept. The result therefore matches that of a single suffix array, regardless of partitioning.

    Null or empty HTML yields empty text. Pages without a URL are treated as one host. Pages with identical HTML are
    counted once, so duplicate pages and rows keep their text. Ties in container weight go to the first container.
    Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), HOST_PATTERN, 1))
    inputs = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.xxhash64(host).alias("host"),
        F.xxhash64(host, html_col).alias("content"),
        F.make_valid_utf8(F.coalesce(html_col, F.lit(""))).alias("html"),
    )
    parsed = inputs.mapInArrow(
        _parse_pages, f"{inputs.drop('html').schema.toDDL()}, blocks {BLOCKS_SCHEMA}"
    )
    partitioned, large_hosts = _partition_by_host(parsed, inputs)
    num_senders, large_host_bytes = (
        large_hosts.agg(F.sum("parts"), F.sum("bytes")).fillna(0).first()
    )
    num_shards = shard_count(pages.sparkSession, large_host_bytes / 2)

    def build_proposals(rows: pa.Table) -> pa.Table:
        return (
            _HostPartition(rows, config, num_shards).proposals()
            if rows["divided"][0].as_py()
            else _build_proposal_table(0, [], [], [])
        )

    def request_counts(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        request = (np.empty(0),) * 3
        if rows.num_rows and rows["divided"][0].as_py():
            request = _HostPartition(rows, config, num_shards).request(
                _keys(candidates)
            )
        return pa.Table.from_batches(
            [build_messages(rows["part"][0].as_py() if rows.num_rows else 0, request)]
        )

    def extract_text(rows: pa.Table, replies: pa.Table) -> pa.Table:
        partition = _HostPartition(rows, config, num_shards)
        for totals in replies["totals"].to_pylist():
            partition.receive(_keys(replies), decode_replies(totals))
        results = partition.main_blocks()
        texts, drop_counts = zip(
            *(
                results.get(content_hash, ("", 0))
                for content_hash in rows["content"].to_pylist()
            )
        )
        return pa.table(
            {
                "id": rows["id"],
                "url": rows["url"],
                "text": list(texts),
                "n_dropped": list(drop_counts),
            }
        )

    partitions = partitioned.groupBy("part")
    candidates = _template_candidates(
        partitions.applyInArrow(build_proposals, PROPOSAL_FIELDS), large_hosts, config
    )
    requests = partitions.cogroup(candidates.groupBy("block")).applyInArrow(
        request_counts, MESSAGE_FIELDS
    )
    host_totals = (
        aggregate_corpus_counts(requests, num_senders, "totals")
        .join(candidates, "block", "left")
        .groupBy("block")
    )
    output_schema = (
        f"id {dict(inputs.dtypes)['id']}, url string, text string, n_dropped long"
    )
    return (
        partitions.cogroup(host_totals)
        .applyInArrow(extract_text, output_schema)
        .select(
            F.col("id").alias(id_col),
            F.col("url").alias(url_col),
            "text",
            F.length("text").cast("long").alias("n_chars"),
            "n_dropped",
        )
    )


def _partition_by_host(
    parsed: DataFrame, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed pages with partition assignments, and the hosts that span multiple partitions.

    Adds `part` (partition key), `divided` (the host is split) and `counted` (the page contributes to page counts).
    Duplicates of a page go to the same partition and are counted once. Hot content keys are salted across
    partitions, and only one duplicate is counted. Sizes and hot keys are computed from the unparsed `pages` to avoid
    parsing any page twice.
    """
    salt = F.xxhash64("id", "url")
    load = F.greatest(F.col("rows") / PART_PAGES, F.col("bytes") / PART_BYTES)
    size_aggs = F.count("*").alias("rows"), F.sum(F.octet_length("html")).alias("bytes")
    content_stats = materialize_compacted(
        pages.groupBy("host", "content").agg(
            *size_aggs, F.min(salt).alias("first_draw")
        )
    )
    host_stats = content_stats.groupBy("host").agg(
        F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")
    )
    large_hosts = materialize_compacted(
        host_stats.select("host", "bytes", F.ceil(load).alias("parts")).filter(
            "parts > 1"
        )
    )
    hot_keys = content_stats.filter((F.col("rows") > 1) & (load > 0.25)).select(
        "content", "first_draw"
    )

    is_hot_key = F.col("first_draw").isNotNull()
    partition_index = F.pmod(
        F.when(is_hot_key, salt).otherwise(F.col("content")),
        F.coalesce("parts", F.lit(1)),
    )
    joined = lookup_join(parsed, large_hosts, ["host"], "left", pages.select("host"))
    partitioned = lookup_join(
        joined, hot_keys, ["content"], "left", pages.select("content")
    ).select(
        F.xxhash64("host", partition_index).alias("part"),
        F.col("parts").isNotNull().alias("divided"),
        (~is_hot_key | (salt == F.col("first_draw"))).alias("counted"),
        *parsed.columns,
    )
    return partitioned, large_hosts


def _build_proposal_table(
    host: int, groups: Sequence[int], keys: Sequence[int | None], pages: Sequence[int]
) -> pa.Table:
    columns = {"host": [host] * len(keys), "group": groups, "key": keys, "pages": pages}
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def _template_candidates(
    proposals: DataFrame, large_hosts: DataFrame, config: RepetitionConfig
) -> DataFrame:
    """Return `candidates`, a superset of the host's template keys, for each partition (`block`) of a split host.

    A partition proposes substrings found on at least `template_share / 2` of its pages. Partitions that don't
    propose a substring therefore contribute less than half of the page count a template requires, so the proposals
    must account for the rest. This limits the candidates to a few pages' worth of keys, regardless of host size.
    """
    counts = proposals.groupBy("host", "group", "key").agg(
        F.sum("pages").alias("pages")
    )
    candidates = (
        counts.withColumn(
            "all_pages", F.max("pages").over(Window.partitionBy("host", "group"))
        )
        .filter(F.col("pages") >= config.template_share / 2 * F.col("all_pages"))
        .groupBy("host")
        .agg(F.collect_list("key").alias("candidates"))
    )
    partitions = large_hosts.select(
        "host", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("place")
    )
    return partitions.join(candidates.hint("merge"), "host").select(
        F.xxhash64("host", "place").alias("block"), "candidates"
    )


def _keys(candidates: pa.Table) -> np.ndarray:
    return pc.list_flatten(candidates["candidates"]).to_numpy().view(np.uint64)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks_type = pa.list_(pa.struct(list(zip(Block._fields, _BLOCK_TYPES))))
    for batch in batches:
        for batch_slice in text_batch_slices(batch["html"]):
            blocks = pa.array(
                [
                    extract_blocks(page)
                    for page in batch["html"][batch_slice].to_pylist()
                ],
                blocks_type,
            )
            yield batch[batch_slice].drop_columns("html").append_column(
                "blocks", blocks
            )


class _HostPartition:
    """Substring index over the distinct pages in one partition of a host, excluding pages with no blocks.

    Each block is tokenized as a path token, its words and an end token. A unique sentinel follows each page so that
    matches cannot cross page boundaries. The same word gets different tokens inside and outside an article.
    """

    def __init__(self, rows: pa.Table, config: RepetitionConfig, num_shards: int):
        self._repeats = config
        self._shards = num_shards
        self._host = rows["host"][:1].to_numpy().view(np.uint64)
        non_empty = rows.filter(pc.list_value_length(pc.field("blocks")) > 0).sort_by(
            [("counted", "descending")]
        )
        self._contents, first_idx = np.unique(
            non_empty["content"].to_numpy(), return_index=True
        )
        page_blocks = non_empty["blocks"].take(first_idx).combine_chunks()
        counted = non_empty["counted"].to_numpy()[first_idx]
        self._blocks = list(
            map(
                Block, *(field.to_pylist() for field in page_blocks.flatten().flatten())
            )
        )
        self._borders = lengths_to_offsets(page_blocks.value_lengths().to_numpy())
        self._page_count = counted.sum()

        words, self._offsets = word_hashes(page_blocks.flatten().field("text"))
        sizes = np.diff(self._offsets) + 2
        page_indices = offsets_to_row_indices(self._borders)
        starts = lengths_to_offsets(sizes)[:-1] + page_indices
        self._word_places = concat_ranges(starts + 1, sizes - 2)
        # Append an empty, uncounted page so the token stream is never empty.
        page_sizes = (
            np.bincount(page_indices, sizes, len(counted) + 1).astype(np.intp) + 1
        )
        self._page_of = offsets_to_row_indices(lengths_to_offsets(page_sizes))
        self._page_ends = np.cumsum(page_sizes) - 1

        self._in_article = np.zeros(len(self._page_of), bool)
        self._in_article[concat_ranges(starts, sizes)] = np.repeat(
            [b.declared == IN_ARTICLE for b in self._blocks], sizes
        )
        self._tokens = self._in_article.astype(np.uint64)
        self._tokens[starts] += mix64(np.array([block.path for block in self._blocks]))
        self._tokens[self._word_places] += words
        self._tokens[self._page_ends] = 2 + np.arange(len(page_sizes))
        self._lengths = np.full(len(self._tokens), config.tokens, np.int32)
        self._lengths[starts] = np.minimum(sizes, config.tokens)
        self._substrings = LongSubstrings(
            self._tokens, self._lengths, self._page_of, np.append(counted, False)
        )

    def proposals(self) -> pa.Table:
        """Return page counts for locally frequent substrings. In each group, a null key holds the total page count."""
        page_counts = self._substrings.pages
        frequent_indices, keys = self._keyed(
            page_counts >= max(self._repeats.template_share / 2 * self._page_count, 1)
        )
        return _build_proposal_table(
            self._host.view(np.int64).item(),
            [*assign_shards(keys, PROPOSAL_GROUPS).tolist(), *range(PROPOSAL_GROUPS)],
            [*keys.view(np.int64).tolist(), *[None] * PROPOSAL_GROUPS],
            [
                *page_counts[frequent_indices].tolist(),
                *[self._page_count] * PROPOSAL_GROUPS,
            ],
        )

    def request(self, candidates: np.ndarray) -> Request:
        """Return local page counts for substrings that need host-wide totals, plus the partition's page count."""
        indices, keys = self._asked(candidates)
        return (
            assign_shards(keys, self._shards),
            keys,
            np.append(self._substrings.pages, self._page_count)[indices],
        )

    def receive(self, candidates: np.ndarray, totals: np.ndarray) -> None:
        counts = np.append(self._substrings.pages, self._page_count)
        counts[self._asked(candidates)[0]] = totals
        self._substrings.pages, self._page_count = counts[:-1], counts[-1]

    def main_blocks(self) -> dict[int, tuple[str, int]]:
        """Map each page's content hash to its main text and number of dropped blocks."""
        doc_freq = self._substrings.pages_sharing()[self._word_places]
        config = self._repeats

        def meets_coverage(min_pages: float) -> list[bool]:
            return (
                row_sums(doc_freq >= min_pages, self._offsets)
                >= config.coverage * np.diff(self._offsets)
            ).tolist()

        is_repeated = meets_coverage(2)
        is_template = meets_coverage(
            max(config.template_pages, config.template_share * self._page_count)
        )
        novelty = row_sums(
            np.where(self._in_article[self._word_places], 1, 1 / doc_freq),
            self._offsets,
        ).tolist()
        results = {}
        for content_hash, page_slice in zip(
            self._contents.tolist(), map(slice, self._borders, self._borders[1:])
        ):
            texts = _unique_runs(
                self._blocks[page_slice],
                is_repeated[page_slice],
                is_template[page_slice],
                novelty[page_slice],
            )
            results[content_hash] = "\n\n".join(texts), len(
                self._blocks[page_slice]
            ) - len(texts)
        return results

    def _asked(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and keys of substrings that need host-wide totals, sorted by key.

        The index one past the last substring represents the total page count. Only template text is removed from a
        single-container article, so only `candidates` need totals there.
        """
        starts = self._substrings.starts
        stops = starts + self._lengths[starts]
        non_article_cumsum = lengths_to_offsets(~self._in_article)
        pages = (
            self._blocks[page_slice]
            for page_slice in map(slice, self._borders, self._borders[1:])
        )
        is_multi_container = [
            len({block.path for block in page if block.declared == IN_ARTICLE}) > 1
            for page in pages
        ]
        needs_total = self._substrings.starting_at(
            np.array([*is_multi_container, False])[self._page_of]
        )
        needs_total |= (
            non_article_cumsum.take(stops, mode="clip") > non_article_cumsum[starts]
        )
        indices, keys = self._keyed(np.full(len(starts), True))
        mask = needs_total[indices] | np.isin(keys, candidates)
        requested_indices = np.append(indices[mask], len(starts))
        keys = np.append(keys[mask], self._host)
        return requested_indices[np.argsort(keys)], np.sort(keys)

    def _keyed(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and host-wide hash keys of substrings selected by `mask` that end within their page."""
        starts = self._substrings.starts
        stops = starts + self._lengths[starts]
        indices = np.flatnonzero(
            mask & (stops <= self._page_ends[self._page_of[starts]])
        )
        starts = starts[indices]
        stops = stops[indices]
        keys = np.repeat(self._host, len(indices))
        for step in range(self._repeats.tokens):
            keys = np.where(
                starts + step < stops,
                mix64(keys ^ self._tokens.take(starts + step, mode="clip")),
                keys,
            )
        return indices, keys


def _unique_runs(
    page: list[Block],
    is_repeated: list[bool],
    is_template: list[bool],
    novelty: list[float],
) -> list[str]:
    article_chars = [len(block.text) * (block.declared == IN_ARTICLE) for block in page]
    is_duplicate = sum(compress(article_chars, is_template)) > (
        1 - MIN_UNIQUE_SHARE
    ) * sum(article_chars)
    candidates = [
        i
        for i, block in enumerate(page)
        if not block.is_menu and (is_duplicate or not is_template[i])
    ]
    if not candidates:
        return []
    declared = max(page[i].declared for i in candidates)
    candidates = [i for i in candidates if page[i].declared == declared]

    weights = Counter()
    for i in candidates:
        weights[page[i].path] += novelty[i]
    body_path = max(weights, key=weights.get)
    content_paths = {body_path} | {
        page[i].path for i in candidates if not is_repeated[i] and not page[i].is_bare
    }
    # If the article contains its own title, bare text must be nested deeper to count as part of it.
    min_depth = 1 + max(
        (block.depth for block in page if block.path == body_path and block.is_title),
        default=-1,
    )
    unique = {
        i
        for i in candidates
        if not is_repeated[i] and declared < IN_ARTICLE and page[i].depth >= min_depth
    }
    eligible = unique | {
        i
        for i in candidates
        if page[i].path == body_path
        or (page[i].path in content_paths and not is_repeated[i])
    }
    runs = (
        [page[i] for i in run]
        for is_eligible, run in groupby(range(len(page)), eligible.__contains__)
        if is_eligible
    )
    return [
        block.text
        for run in runs
        if any(b.path in content_paths for b in run)
        for block in run
    ]
