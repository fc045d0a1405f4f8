"""Strict CSV parsing.

Spark's CSV reader repairs stray quotes and pads short lines. Quality gates need to detect those errors,
so lines and cells are split with string expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell is either fully double-quoted, with inner quotes doubled, or contains no commas or quotes.
CELL = r'(?:"((?:[^"]++|"")*+)"|([^,"]*+))'
WELL_QUOTED_LINE = rf"\A{CELL}(?:,{CELL})*+\z"
FIRST_LINE = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def lines(text: Column) -> Column:
    """Split text into non-empty lines. LF and CRLF end a line, even inside quotes."""
    # Fast path: most files have no CR, and splitting on a single literal character avoids the regex engine.
    return F.array_remove(
        F.when(text.contains("\r"), F.split(text, "\r?\n")).otherwise(
            F.split(text, "\n")
        ),
        "",
    )


def first_line(text: Column) -> Column:
    """Return the first non-empty line, or null, without splitting the rest of the file."""
    return F.nullif(F.regexp_extract(text, FIRST_LINE, 1), F.lit(""))


def cells(line: Column) -> Column:
    """Split a line into unquoted cells. Return null if its quoting is malformed."""
    # A line never contains LF, so LF is a safe delimiter for the unquoted cells.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), f",{CELL}", "\n$1$2")
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(line.rlike(WELL_QUOTED_LINE), F.split(unquoted, "\n"))


def cell_count(line: Column) -> Column:
    """Count cells as unquoted commas plus one, even if the quoting is malformed. Return 0 for a null line."""
    outside_quotes = F.regexp_replace(line, '"[^"]*+"', "")
    return F.coalesce(F.regexp_count(outside_quotes, F.lit(",")) + 1, F.lit(0))
