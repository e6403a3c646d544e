"""Tests comparing strict JSON parsing with Python's parser. All inputs, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest

from haulbook.operators.json_text import (
    count_elements,
    explode_elements,
    explode_key_types,
    extract_fields,
)
from tests.support import assert_same_rows, make_df

KEYS = ['"a"', '"b"', '"A"', '"\\u0061"', '""', '"a.b"', '"é\\""']
SCALARS = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0",
        "-0.0",
        "7",
        "1.50",
        "1e3",
        "1E+2",
        "-2.5e-7",
        "1e400",
    ),
    *("123456789012345678901234567890", "0.00499999999999999999", "12345678.90"),
    *(
        '""',
        '"x"',
        '"1.50"',
        '"null"',
        '" a "',
        '"[1]"',
        '"{\\"a\\":1}"',
        '"\\\\"',
        '"\\\\u0041"',
        '"\\":"',
    ),
    *(
        '"я"',
        '"\\u044F"',
        '"🚲"',
        '"\\ud83d\\udeb2"',
        '"\\u001f\\n\\/\\b"',
        '" \x7f"',
        '"$1\\\\$2"',
    ),
]
EDGE_CASES = [
    *(
        None,
        "",
        " ",
        "﻿{}",
        "{} {}",
        "{},{}",
        "[] []",
        "[],[]",
        "{}x",
        "[1]]",
        "{}}",
        "[1,]",
        '{"a":1,}',
    ),
    *(
        "{'a':1}",
        "{a:1}",
        "{1:2}",
        '{"a":NaN}',
        "[Infinity]",
        '{"a":01}',
        '{"a":+1}',
        '{"a":.5}',
        '{"a":1.}',
    ),
    *(
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"a":"x\\q,"b":1}',
        '{"c":"\\q"}',
        "{/**/}",
        '{"a":1}],"b":[{}',
        '{"a":1},null',
    ),
    *('{"a":"x"},{"a":"\\ufdd0"}', '[1],["\\ufdd0"]', '{"a":"x"},{"a":"\\ufdd0"}]}'),
    '{"a":"' + '\\" long ' * 40_000 + '","b":1.50}',
    '[ "' + "\\u044f\\\\" * 40_000 + '", 1.50]',
    '{"a":' + "[" * 200 + "1.50" + "]" * 200 + "}",
]


class JsonNumber(str):
    """A JSON number stored as its original literal text."""


class JsonObject(list):
    """A JSON object stored as ordered key-value pairs, preserving duplicate keys."""


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
            object_pairs_hook=JsonObject,
        )
    except (TypeError, ValueError):
        return None


def compact_text(value):
    if isinstance(value, JsonObject):
        return (
            "{"
            + ",".join(
                f"{compact_text(key)}:{compact_text(member)}" for key, member in value
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact_text, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def generate_random_json(rng, depth=0):
    def add_whitespace(token):
        return (
            rng.choice(["", "", "", " ", "\n\t"])
            + token
            + rng.choice(["", "", "", "\r "])
        )

    json_type = rng.choice(["object", "array"] + ["scalar"] * 4 * depth)
    if json_type == "scalar":
        return add_whitespace(rng.choice(SCALARS))
    members = [generate_random_json(rng, depth + 1) for _ in range(rng.randrange(5))]
    if json_type == "array":
        return add_whitespace("[" + ",".join(members) + "]")
    return add_whitespace(
        "{"
        + ",".join(f"{add_whitespace(rng.choice(KEYS))}:{member}" for member in members)
        + "}"
    )


def corrupt_json(rng, text):
    pos = rng.randrange(len(text))
    return rng.choice(
        [
            text[:pos],
            text[pos:],
            text[:pos] + rng.choice('",]}:') + text[pos:],
            text + text[pos:],
        ]
    )


@pytest.fixture(scope="module")
def texts():
    rng = Random(7)
    valid_texts = [generate_random_json(rng) for _ in range(1500)]
    corrupted_texts = [
        corrupt_json(rng, text) for text in valid_texts if "\\ud83d" not in text
    ]
    return [
        *EDGE_CASES,
        *SCALARS,
        *valid_texts,
        *(compact_text(parse_json(text)) for text in valid_texts),
        *corrupted_texts,
    ]


@pytest.fixture(scope="module")
def rows(spark, texts):
    return make_df(spark, {"id": "bigint", "text": "string"}, enumerate(texts))


def test_extract_fields_preserves_literals_and_requires_valid_objects(rows, texts):
    def get_expected_fields(value):
        if type(value) is not JsonObject:
            return None
        fields = (dict(value).get(key) for key in ("a", "b"))
        return tuple(
            field if field is None or type(field) is str else compact_text(field)
            for field in fields
        )

    actual_df = extract_fields(rows, "text", ["a", "b"]).select("id", "fields")
    assert_same_rows(
        actual_df,
        (
            (row_id, get_expected_fields(parse_json(text)))
            for row_id, text in enumerate(texts)
        ),
    )


def test_explode_elements_returns_compact_json_and_preserves_number_literals(
    rows, texts
):
    arrays = {
        row_id: value
        for row_id, text in enumerate(texts)
        if type(value := parse_json(text)) is list
    }
    expected = (
        (row_id, *entry)
        for row_id, value in arrays.items()
        for entry in enumerate(map(compact_text, value))
    )
    assert_same_rows(explode_elements(rows, "text", "element"), expected)
    expected_lengths = (
        (row_id, len(arrays[row_id]) if row_id in arrays else None)
        for row_id in range(len(texts))
    )
    assert_same_rows(
        count_elements(rows, "text", "length").drop("text"), expected_lengths
    )


def test_explode_key_types_uses_last_value_for_duplicate_keys(rows, texts):
    type_names = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        JsonObject: "object",
    }
    expected = []
    for row_id, text in enumerate(texts):
        value = parse_json(text)
        if type(value) is JsonObject:
            expected += [
                (row_id, key, type_names[type(member)])
                for key, member in dict(value).items()
            ]
        else:
            expected.append((row_id, None, "not_object"))
    assert_same_rows(explode_key_types(rows, "text").drop("text"), expected)


def test_numeric_fields_preserve_digits_beyond_double_precision(spark):
    texts = [
        '{"n": 0.00499999999999999999}',
        '{"\\u006e":999999999999.994999}',
        '{"n":12.5}',
    ]
    parsed_df = extract_fields(
        make_df(spark, {"text": "string"}, zip(texts)), "text", ["a"], ["n"]
    )
    assert_same_rows(
        parsed_df.select("fields.n"),
        [("0.00499999999999999999",), ("999999999999.994999",), ("12.5",)],
    )
