"""Test the strict number, CSV and JSON parsers against pure Python references. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import json
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from holdfast.functions import csv_text, json_text
from holdfast.functions.numbers import is_blank, parse_number
from tests.support import make_dataframe


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_dataframe(spark, ({"text": text} for text in texts), "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "12": 12,
        "-3.5": -3.5,
        " +1.2E+03\t\n": 1200,
        "1.": 1,
        ".5": 0.5,
        "\x0b7\x0c": 7,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e3",
        "12.5d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1 0",
        "\u0661",
        "\xa01",
    ]
    assert apply_to_texts(
        spark, parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_is_blank_matches_null_or_ascii_whitespace(spark):
    expected = {None: True, "": True, " \t\r\n": True, "\xa0": False, " a ": False}
    assert apply_to_texts(spark, is_blank, expected) == expected


def test_lines_split_on_lf_or_crlf_and_skip_empty_lines(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("a\r\n", repeat=length)
    ]
    expected = {
        text: [line for line in text.replace("\r\n", "\n").split("\n") if line]
        for text in texts
    }
    assert apply_to_texts(spark, csv_text.lines, texts) == expected
    assert apply_to_texts(spark, csv_text.first_line, texts) == {
        text: next(iter(expected[text]), None) for text in texts
    }


def parse_csv_line_strict(line: str) -> list[str] | None:
    """Return the parsed cells if they round-trip to the input line under some valid quoting, otherwise None."""
    cells = next(csv.reader([line]))
    variants = [
        [
            '"' + cell.replace('"', '""') + '"',
            *([] if set(cell) & set(',"') else [cell]),
        ]
        for cell in cells
    ]
    return cells if line in map(",".join, product(*variants)) else None


def test_csv_cells_match_strict_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('$,"', repeat=length)
    ]
    assert apply_to_texts(spark, csv_text.cells, lines) == {
        line: parse_csv_line_strict(line) for line in lines
    }


def test_long_quoted_lines_are_parsed_without_truncation(spark):
    line = ",".join(['"' + 'a"",' * 20_000 + '"'] + ['"b"'] * 20_000)
    assert (
        apply_to_texts(spark, csv_text.cells, [line])[line]
        == ['a",' * 20_000] + ["b"] * 20_000
    )


def test_commas_within_quotes_do_not_count_as_separators(spark):
    expected = {None: 0, "a": 1, "a,": 2, '"a,b",c': 2, 'x"a,b"y,"c"",d"': 2}
    assert apply_to_texts(spark, csv_text.cell_count, expected) == expected


def parse_json_object_strict(text: str) -> list[tuple] | None:
    """Return (key, value) pairs with non-string values as None, or None if the text is not a single JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text, object_pairs_hook=tuple, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(parsed, tuple):
        return None
    return [(key, value if isinstance(value, str) else None) for key, value in parsed]


def test_json_members_match_strict_parser_on_fuzzed_objects(spark):
    rng = random.Random(3)
    seed_corpus = [
        '{"a":"x\\"y\\\\","b":-1.5e3,"a":"7"}',
        '{"": null, "c": {"d": [1, true]}, "e": " "}',
        "{}",
        '{"a":1}',
    ]
    tokens = [
        *"{}[],:\"\\' \t\n0.-ex/",
        "NaN",
        '""',
        '"a":1',
        "\\u00e9",
        "\x00",
        '{"":""}]',
    ]
    texts = set(seed_corpus)
    for _ in range(20_000):
        text = rng.choice(seed_corpus)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(["", *tokens])
                + text[offset + rng.randint(0, 1) :]
            )
        texts.add(text)

    def decode_entry(entry):
        string_value = F.when(
            json_text.is_string(entry["value"]), json_text.unmark(entry["value"])
        )
        return F.struct(json_text.unmark(entry["key"]), string_value)

    actual = apply_to_texts(
        spark,
        lambda text: F.transform(
            F.map_entries(json_text.parse_object_members(text)), decode_entry
        ),
        texts,
    )
    assert {
        text: actual[text]
        for text in texts
        if actual[text] != parse_json_object_strict(text)
    } == {}


@pytest.mark.parametrize(
    ("left", "right", "equal"),
    [
        ('{"a":"1","b":"2"}', ' { "b" : "2",\n"a" : "\\u0031" } ', True),
        ('{"a":"0","a":"1"}', '{"a":"1"}', True),
        ('{"a":"1"}', '{"a":1}', False),
        ('{"a":"1"}', '{"a":"1","b":null}', False),
    ],
)
def test_canonical_json_ignores_only_key_order_and_formatting(
    spark, left, right, equal
):
    canonical = apply_to_texts(spark, json_text.canonical, [left, right])
    assert (
        None not in canonical.values()
        and (canonical[left] == canonical[right]) is equal
    )
