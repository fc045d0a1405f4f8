"""Removing runs of lines that occurred earlier in the corpus, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import join_results
from holdfast.llm.side_tables import materialize_compacted
from holdfast.llm.words import WHITE_SPACE
from holdfast.operators.partitioning import salted_join
from holdfast.sources.storage import materialize

WINDOW_KEY = ["hash_a", "hash_b"]

# The default result as DuckDB SQL over the table `documents`, comparing the lines themselves.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
windows AS (
    SELECT doc_id, number, lead(number, 2) OVER doc AS last_number,
        [content, lead(content, 1) OVER doc, lead(content, 2) OVER doc] AS contents
    FROM trimmed WHERE content <> '' WINDOW doc AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT * FROM windows WHERE last_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, number) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(number, last_number + 1)) AS number FROM later),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS text, count(*) AS n_kept
    FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, CASE WHEN parts IS NOT NULL THEN coalesce(text, '') END AS text,
    coalesce(len(parts), 0) - coalesce(n_kept, 0) AS n_removed_lines
FROM split LEFT JOIN kept USING (doc_id)
"""


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut from each text the lines that a later occurrence of a window of consecutive lines covers.

    Windows overlap, skip blank lines and ignore white space around a line. The occurrence in the document with
    the smallest id, and the earliest there, is the first. Blank lines inside a removed window go with it.

    Every row comes back with its new text, `removed_spans` (the `first` and `last` line of each cut, from 0) and
    `n_removed_lines`. Null texts and those with fewer lines than a window are unchanged, and a full copy becomes
    empty. Null is the smallest id. Rows that share an id are ordered by a hash of their texts, and rows equal in
    id and text are one document, so each gets the same result.

    Only 128-bit hashes are shuffled to find repeats. A frequent window is aggregated before the shuffle and salted
    in the join.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")
    identity = F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")
    )
    lines = F.split(text_col, "\n")
    split = docs.select(identity.alias("doc"), lines.alias("lines"))
    windows = materialize(
        split.select("doc", F.inline(_hash_windows(F.col("lines"), window)))
    )

    place = F.struct("doc", "first")
    counted = windows.groupBy(*WINDOW_KEY).agg(
        F.min(place).alias("earliest"), F.count("*").alias("occurrences")
    )
    repeated = materialize_compacted(
        counted.filter("occurrences > 1").drop("occurrences")
    )
    cuts = (
        salted_join(windows, repeated, WINDOW_KEY)
        .filter(place != F.col("earliest"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("covered"))
        .select("doc", _let(F.col("covered"), _merge_windows).alias("removed_spans"))
    )

    spans = F.coalesce("removed_spans", F.array())
    return join_results(docs, identity, cuts).withColumns(
        {
            text_col: F.when(F.size(spans) > 0, _remove_spans(lines, spans)).otherwise(
                F.col(text_col)
            ),
            "removed_spans": spans,
            "n_removed_lines": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda n, cut: n + cut.last - cut.first + 1,
            ),
        }
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once. Named directly inside a lambda, it would be evaluated for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _hash_windows(lines: Column, width: int) -> Column:
    """The hashes and the first and last line number of each window."""

    def hashed(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE))).alias("hash"),
        )

    def window_at(filled: Column, start: Column) -> Column:
        hashes = [filled[start + step]["hash"] for step in range(width)]
        return F.struct(
            F.xxhash64(*hashes).alias("hash_a"),
            F.xxhash64(F.lit(1), *reversed(hashes)).alias("hash_b"),
            filled[start]["number"].alias("first"),
            filled[start + width - 1]["number"].alias("last"),
        )

    def all_windows(filled: Column) -> Column:
        openers = F.slice(filled, 1, F.greatest(F.size(filled) - width + 1, F.lit(0)))
        return F.transform(openers, lambda _, start: window_at(filled, start))

    return _let(
        F.filter(
            F.transform(lines, hashed),
            lambda line: line["hash"] != F.xxhash64(F.lit("")),
        ),
        all_windows,
    )


def _merge_windows(covered: Column) -> Column:
    """Merge sorted windows that overlap or touch into spans."""
    opening = F.filter(
        covered,
        lambda span, i: F.coalesce(
            span.first > F.get(covered, i - 1).last + 1, F.lit(True)
        ),
    )
    closing = F.filter(
        covered,
        lambda span, i: F.coalesce(
            F.get(covered, i + 1).first > span.last + 1, F.lit(True)
        ),
    )
    return F.zip_with(
        opening,
        closing,
        lambda a, b: F.struct(a.first.alias("first"), b.last.alias("last")),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """The text made of the lines between the spans."""

    def between(bound: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)), F.transform(spans, lambda span: span.last + 1)
        )
        stops = F.concat(spans["first"], F.array(F.size(bound)))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(bound, start + 1, stop - start),
            )
        )

    return F.array_join(_let(lines, between), "\n")
