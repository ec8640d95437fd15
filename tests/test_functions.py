"""Tests for column expressions using literal inputs. The malformed strings are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fieldledger.functions.forms import input_items
from fieldledger.functions.integers import exact_integer, round_to_integer, to_integer
from fieldledger.functions.labels import is_json, json_label, translations
from fieldledger.functions.text import (
    folded,
    identifier_digits,
    concat_parts,
    masked,
    tokenize_with_tags,
)
from fieldledger.functions.times import period_index
from tests.tables import LABELS


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(expression(F.col("value"))).collect()]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, cases: dict, data_type="string"):
        assert dict(zip(cases, evaluate(expression, cases, data_type))) == cases

    return assert_cases


def test_to_integer_accepts_signs_whitespace_and_leading_zeros(check):
    cases = dict.fromkeys(
        ["7", "007", "+7", " 7 ", "\t7\r\n", "\x0b7\x0c", "0" * 40 + "7"], 7
    )
    check(
        to_integer,
        {
            **cases,
            "-0": 0,
            "-9223372036854775808": -(2**63),
            "9223372036854775807": 2**63 - 1,
        },
    )


def test_to_integer_returns_null_for_invalid_input(check):
    texts = [
        None,
        "",
        " ",
        "+",
        "7.",
        "7.0",
        "1e3",
        "7L",
        "0x7",
        "7 7",
        "- 7",
        str(2**63),
    ]
    texts += ["\N{ARABIC-INDIC DIGIT SEVEN}", "\x017", "7\x7f", "\xa07"]
    check(to_integer, dict.fromkeys(texts))


def test_strict_to_integer_raises_on_invalid_input_but_allows_null(check):
    check(lambda text: to_integer(text, strict=True), {"007": 7, None: None})
    with pytest.raises(PySparkException, match="not a 64-bit integer: 1.5"):
        check(lambda text: to_integer(text, strict=True), {"1.5": None})


def test_exact_integer_accepts_only_canonical_form(check):
    check(
        exact_integer,
        {
            "7": 7,
            "-7": -7,
            "0": 0,
            "-0": None,
            "007": None,
            "+7": None,
            "7 ": None,
            None: None,
        },
    )
    check(exact_integer, {"7\n": None, str(-(2**63)): -(2**63), str(2**63): None})


def test_doubles_round_half_to_even(check):
    null_cases = dict.fromkeys(
        [None, float("nan"), float("inf"), float("-inf"), 2.0**63]
    )
    check(
        round_to_integer,
        {
            34.5: 34,
            35.5: 36,
            34.6: 35,
            -2.5: -2,
            -0.4: 0,
            -(2.0**63): -(2**63),
            **null_cases,
        },
        "double",
    )


def test_decimals_round_half_away_from_zero(check):
    cases = {Decimal("34.5"): 35, Decimal("-2.5"): -3, Decimal("1e20"): None}
    check(lambda number: round_to_integer(number, decimal=True), cases, "decimal(30,1)")


def test_concat_parts_keeps_separators_for_nulls(check):
    check(
        lambda part: concat_parts(F.lit("A"), part, F.lit("C")),
        {"B": "A B C", None: "A  C", "": "A  C"},
    )
    check(lambda part: concat_parts(part, part, part), {None: "  "})


def test_folded_lowercases_and_trims_only_spaces(check):
    check(folded, {" Hill ": "hill", "\tHill": "\thill", "  ": None, None: None})


def test_tokens_are_prefixed_with_source_tag(check):
    cases = {
        " Rice  oat rice ": ["a:rice", "a:oat"],
        "x\ty": ["a:x\ty"],
        "b: a:": ["a:b:", "a:a:"],
        "": [],
        None: [],
    }
    check(lambda text: tokenize_with_tags({"a:": text, "b:": F.lit(None)}), cases)
    check(
        lambda text: tokenize_with_tags({"a:": text, "b:": text}), {"x": ["a:x", "b:x"]}
    )


def test_identifier_digits_rejects_short_and_all_zero_values(check):
    check(
        identifier_digits,
        {
            "01234-56789": "0123456789",
            "012345678": None,
            "0" * 13: None,
            "৯123456789": None,
        },
    )


def test_masking(check):
    check(
        masked,
        {
            "123456": "***456",
            "1234": "*234",
            "123": "***",
            "😀ab😀c": "**b😀c",
            "": "",
            None: None,
        },
    )


def test_json_parsing_matches_strict_parser(evaluate):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_strict(text):
        try:
            value = json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return False, None
        return True, (
            {k: v for k, v in value.items() if isinstance(v, str)}
            if isinstance(value, dict)
            else None
        )

    texts = [text for text in LABELS if text is not None] + [
        '{"English": "a"}]',
        '{"English": "a"}, 1',
        '{"English": "a"}{"English": "b"}',
        '{"English": NaN}',
        '{"English": 01}',
        '{"English": "tab\there"}',
        '{"English": "\\x"}',
        '{"English": "a"} // note',
        '\ufeff{"English": "a"}',
        '{"Engl\\u0069sh": "a\\"\\\\", "": "b", "n": 1e400, "o": {"k": 1, "k": 2}, "p": ["q"]}',
        '{"English": "' + 'long \\"' * 20_000 + '"}',
    ]
    assert list(zip(evaluate(is_json, texts), evaluate(translations, texts))) == [
        parse_strict(text) for text in texts
    ]


def test_json_label_returns_last_top_level_match_as_string(check):
    cases = {
        '{"English": "Old", "English": "New"}': "New",
        '{"English": 12}': "12",
        '{"English": true}': "true",
        '{"English": ""}': "",
        '{"English": null}': None,
        '{"english": "a"}': None,
        '{"text": {"English": "a"}}': None,
        '[{"English": "a"}]': None,
        '{"English": "a"} x': None,
        None: None,
    }
    check(json_label, cases)
    check(lambda text: json_label(text, "pt.BR"), {'{"pt.BR": "Sim"}': "Sim"})


def test_strict_json_label_raises_on_malformed_json(check):
    check(
        lambda text: json_label(text, strict=True),
        {'{"English": "a"}': "a", "{}": None, None: None},
    )
    with pytest.raises(PySparkException, match="malformed JSON"):
        check(lambda text: json_label(text, strict=True), {'{"English": "a': None})


def test_input_items_extracts_only_direct_children_of_inputs(check):
    cases = {
        '<data><inputs><item name="a &amp; b" qty="1"/><item qty="2"/></inputs></data>': [
            ("a & b", "1"),
            (None, "2"),
        ],
        '<?xml version="1.0" encoding="latin-1"?><data><inputs><item name="ঘ"/></inputs></data>': [
            ("ঘ", None)
        ],
        '<data><inputs><!-- <item name="a"/> --><box><item name="b"/></box></inputs><item name="c"/></data>': [],
        '<other><inputs><item name="a"/></inputs></other>': [],
    }
    check(input_items, cases)


def test_input_items_returns_null_for_invalid_xml(check):
    forms = [None, "", "<data>", "<data/><data/>", "<data/>x"]
    forms += ["<data>&nbsp;</data>", "<!DOCTYPE data><data/>", "<a>\x00</a>"]
    check(input_items, dict.fromkeys(forms))


def test_period_index_ignores_dst_transitions(evaluate):
    timestamps = [datetime(2024, 3, 10, hour, 30) for hour in range(5)]
    hours = evaluate(
        lambda timestamp: period_index(timestamp, timedelta(hours=1)),
        timestamps,
        "timestamp_ntz",
    )
    assert [hour - hours[0] for hour in hours] == [0, 1, 2, 3, 4]
