"""Mix data sources to target weights using weighted fair queueing."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import DEFAULT_SEED, row_hash
from holdfast.llm.side_tables import materialize_compacted
from holdfast.llm.words import WORD_PATTERN
from holdfast.operators.ordered import MAX_SLICES, ROWS_PER_SLICE, SLICE, RunningTotals
from holdfast.operators.partitioning import salted_join
from holdfast.sources.records import collect_bounded, records_frame

Source = str | None
Weights = Mapping[Source, float]

MIN_SLICES = 1024
# Key of a queued row: its document key and its index among that document's duplicates.
PACKET_KEY = ["doc", "repeat"]
REPEATS_PER_RUN = 10_000


@dataclass(frozen=True)
class Mix:
    """A sampling plan that defines which documents are selected, how many times and in what order.

    `sized` has one row per input row. `schedule` has one row per sampled copy, with its `epoch` and its `position`
    (the number of words that precede it in the mix).
    """

    docs: DataFrame
    identity: Column
    sized: DataFrame
    schedule: DataFrame
    has_repeats: bool

    def report(self, id_col: str = "doc_id") -> DataFrame:
        """Return each input row's id, `size`, `source_size`, `target`, words `taken`, `copies` and `source`."""
        copies_df = self.schedule.groupBy(*PACKET_KEY).agg(F.count("*").alias("copies"))
        report_df = self.sized.join(copies_df, PACKET_KEY, "left").fillna(0, ["copies"])
        return report_df.select(
            F.col("doc.id").alias(id_col),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return one input row per sampled copy, globally sorted by position in the mix."""
        keyed_df = self.docs.select(
            self.identity.alias("doc"), F.struct("*").alias("row")
        )
        if self.has_repeats:
            keyed_df = keyed_df.groupBy("doc").agg(
                F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
            )
        sampled_df = salted_join(
            self.schedule.select("doc", "position"), keyed_df, ["doc"]
        )
        return (
            sampled_df.repartitionByRange("position")
            .sortWithinPartitions("position")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = DEFAULT_SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Sample whole documents from each source by weight, up to `budget_share` of the corpus word count.

    `weights` maps every source to a weight, or is a function that builds this mapping from the list of sources in
    code point order, nulls last. Each source is capped at `max_epochs` times its size, and any shortfall is
    redistributed to the other sources.

    Each source queues its documents, reshuffled every epoch, until it reaches its target word count. A document's
    virtual finish time is the queue's cumulative word count, including that document, divided by the target. The
    queues are merged by finish time and truncated at the budget. As a result, every prefix of the mix has the target
    proportions, and each source misses its target by less than one document. Ties are broken by source order.

    Null is a valid source and a valid id. Texts without words have size 0 and are never sampled. Rows with the same
    id, source and text are duplicates: each is counted and queued separately, but all take their other columns from
    one of those rows. The result doesn't depend on partitioning. Running totals are computed in slices, so no task
    holds an entire source.
    """
    source = F.col(source_col).cast("string")
    text = F.col(text_col)
    doc_key = F.struct(
        F.col(id_col).alias("id"), row_hash([source, text]).alias("content")
    )
    word_count = F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    word_counts_df = docs.select(
        doc_key.alias("doc"), source.alias("source"), word_count.alias("size")
    )
    indexed_df = _with_repeat_numbers(word_counts_df).withColumn("words", F.col("size"))

    agg_exprs = (
        F.sum("words").alias("words"),
        F.count("*").alias("packets"),
        F.max("repeat").alias("repeats"),
    )
    source_stats = collect_bounded(
        indexed_df.groupBy("source").agg(*agg_exprs), "sources"
    )
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    sizes = {row.source: row.words for row in source_stats}
    total_rows = sum(row.packets for row in source_stats)
    budget = budget_share * sum(sizes.values())
    targets = allocate_budget(
        budget,
        weights(list(sizes)) if callable(weights) else weights,
        sizes,
        max_epochs,
    )
    slices = min(max(total_rows // ROWS_PER_SLICE, MIN_SLICES), MAX_SLICES)
    source_plans = (
        {
            "name": name,
            "queue": queue_id,
            "source_size": num_words,
            "target": targets[name],
            "slices": 1 + slices * num_rows // total_rows,
        }
        for queue_id, (name, num_words, num_rows, _) in enumerate(source_stats)
    )
    schema = "name string, queue int, source_size long, target double, slices int"
    sources_df = F.broadcast(records_frame(docs.sparkSession, source_plans, schema))
    sized_df = indexed_df.join(sources_df, F.col("source").eqNullSafe(F.col("name")))
    schedule_df = materialize_compacted(
        _merge_queues(
            materialize_compacted(_build_source_queues(sized_df, seed)), budget, slices
        )
    )
    return Mix(
        docs, doc_key, sized_df, schedule_df, any(row.repeats for row in source_stats)
    )


def allocate_budget(
    budget: float, weights: Weights, sizes: Mapping[Source, int], max_epochs: float
) -> dict[Source, float]:
    """Split the budget across sources by weight, redistributing any amount above a source's cap to the others."""
    if invalid_sources := [
        source for source in sizes if not weights.get(source, -1) >= 0
    ]:
        raise ValueError(f"These sources need a weight of 0 or more: {invalid_sources}")
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = sorted(
        (source for source in sizes if weights[source] > 0),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in active_sources:
        targets[source] = float(
            min(max_epochs * sizes[source], budget * weights[source] / remaining_weight)
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def _with_repeat_numbers(rows: DataFrame) -> DataFrame:
    """Number duplicate rows from 0 as `repeat`. Duplicates are counted, then exploded in chunks to avoid skew."""
    chunk_start = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(REPEATS_PER_RUN))
    )
    chunks_df = materialize_compacted(
        rows.groupBy(*rows.columns).count().withColumn("first", chunk_start)
    )
    chunk_end = F.least(F.col("first") + REPEATS_PER_RUN, "count") - 1
    return chunks_df.select(
        *rows.columns, F.explode(F.sequence("first", chunk_end)).alias("repeat")
    )


def _build_source_queues(sized_df: DataFrame, seed: int) -> DataFrame:
    """Return each (row, epoch) pair that starts within its source's target, with its virtual `finish` time."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    sort_hash = F.xxhash64(F.lit(seed), "epoch", *PACKET_KEY)
    shuffled_df = (
        sized_df.filter("words > 0 AND target > 0")
        .withColumn("epoch", F.explode(epochs))
        .withColumns(
            {
                SLICE: F.pmod(sort_hash, "slices"),
                "turn": F.struct(sort_hash, *PACKET_KEY),
            }
        )
    )
    cumulative_words = F.col("epoch") * F.col("source_size") + F.col("words_so_far")
    return (
        _with_cumulative_words(shuffled_df, ["queue", "epoch"])
        .filter(cumulative_words - F.col("words") < F.col("target"))
        .select(
            *PACKET_KEY,
            "epoch",
            "queue",
            "words",
            (cumulative_words / F.col("target")).alias("finish"),
        )
    )


def _merge_queues(queues_df: DataFrame, budget: float, slices: int) -> DataFrame:
    """Merge the queues by finish time, up to the budget. Equal-width time slices hold equal word counts."""
    time_slice = F.floor(F.least("finish", F.lit(1.0)) * slices)
    sliced_df = queues_df.withColumns(
        {SLICE: time_slice, "turn": F.struct("finish", "queue")}
    )
    within_budget_df = _with_cumulative_words(sliced_df, []).filter(
        F.col("words_so_far") <= budget
    )
    return within_budget_df.select(
        *PACKET_KEY, "epoch", (F.col("words_so_far") - F.col("words")).alias("position")
    )


def _with_cumulative_words(sliced_df: DataFrame, by: list[str]) -> DataFrame:
    totals = RunningTotals(by, "turn", ["words"])
    return totals.accumulate(sliced_df.join(totals.offsets(sliced_df), totals.keys))
