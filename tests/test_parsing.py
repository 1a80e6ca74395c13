from __future__ import annotations

import math
import re
from itertools import product

from signalwatch.functions import parsing
from signalwatch.sources.tables import create_small_table
from tests.made_up import INVALID_NUMBERS


def parse(spark, parser, texts) -> dict:
    df = create_small_table(spark, zip(texts), "text string")
    return dict(df.select("text", parser("text")).collect())


def test_number_parsing_matches_decimal_grammar(spark):
    # Synthetic inputs: all short strings over the relevant characters, plus known edge cases.
    texts = [
        "".join(t) for length in range(6) for t in product("1.e+- ", repeat=length)
    ]
    texts += [
        *INVALID_NUMBERS,
        "7\n",
        "1d",
        "1E-999",
        "٣",
        "1_000",
        "1" * 400,
        "1#" * 5000,
    ]
    grammar = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    expected = {
        text: (
            float(text)
            if grammar.fullmatch(text or "") and math.isfinite(float(text))
            else None
        )
        for text in texts
    }
    assert parse(spark, parsing.number, texts) == expected


def test_satellite_numbers_must_be_32_bit_integers(spark):
    expected = {"7": 7, "007": 7, "7.0": 7, "-3": -3, "7.5": None, "G07": None}
    expected |= {"2147483647": 2**31 - 1, "-2147483648": -(2**31), "2147483648": None}
    assert parse(spark, parsing.whole_number, expected) == expected


def test_label_parsing_truncates_decimals(spark):
    expected = {
        "1": 1,
        " 1.9": 1,
        "0.99": 0,
        "2": 0,
        "-1": 0,
        "true": 0,
        "1e300": 0,
        None: 0,
    }
    assert parse(spark, parsing.label, expected) == expected


def test_channel_parsing_strips_prefix(spark):
    expected = {"ch3": 3, "3": 3, "ch": None, "CH3": None, "x": None}
    assert parse(spark, parsing.channel_number, expected) == expected
