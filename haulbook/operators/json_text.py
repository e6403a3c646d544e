"""Strict, lossless JSON parsing with Spark's built-in parser.

`from_json` alone is not enough for a raw layer that identifies records by their exact text: it ignores
anything after the first value, and it reformats fractional numbers by converting them to doubles.

* To reject trailing text, the input is parsed as the first element of an array whose second element
  must be a sentinel appended directly after it. The sentinel is random, so no input can forge it.
* To preserve formatting, every number and string value is first wrapped in a marked array, which the
  parser copies verbatim, and unwrapped afterwards. With `§` as the marker, `{"a": 1.50, "b": "x"}` is
  parsed as `{"a": ["§1.50",""], "b": ["§","x"]}`. This costs more than the parse itself, so it is done
  only for rows where it could affect the result.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from haulbook.operators.rows import evaluate_once, first_matching_label

# A Unicode noncharacter: reserved for internal use, so it should not appear in input text.
_MARKER = "\ufdd0"
_END_SENTINEL = token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# All quantifiers that can match long text are possessive, to prevent backtracking.
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# From the end of the previous match: (1) punctuation, keywords and keys, then (2) a string body or (3) a number.
_NEXT_SCALAR = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY}"\s*+:)*+)(?:"({_STRING_BODY})"|([-+.\deE]++))'
)
# Captures (1) a wrapped string with its quotes, or (2) a wrapped number.
_WRAPPED_SCALAR = rf'\["{_MARKER}(?:",("{_STRING_BODY}")|([^"]++)","")\]'
_WRAPPER_PREFIX = f'["{_MARKER}'
_STRING_WRAPPER_PREFIX = f'["{_MARKER}"'

_SURROGATE_PAIR = r"\\uD[89AB]..\\uD[C-F].."
_ESCAPE_OR_PLAIN_RUN = rf"{_SURROGATE_PAIR}|\\u....|\\.|[^\\]++"
# Matches the parser's output for fractional numbers, -0 and nested values.
_MAYBE_REFORMATTED = r'\A(?:-?\d++\.\d|0\z|"?-?Infinity|[\[{])'
# Numbers of up to 15 digits round-trip through a double if their exponent has at most two digits.
_LONG_NUMBER_FOLLOWS = r'"\s*+:\s*+-?(?:[\d.]{17}|[\d.]++[eE][+-]?\d{3})'
_ASCII_ESCAPE = r"\\u00[2-7]"


def extract_fields(
    df: DataFrame,
    json_col: str,
    text_keys: Sequence[str],
    number_keys: Sequence[str] = (),
) -> DataFrame:
    """Add `fields`, a struct of top-level values as strings; null unless `json_col` is a single valid JSON object.

    Strings are decoded, missing keys and JSON nulls become null, and other values are returned as compact
    JSON. Keys are case-sensitive, and the last value of a duplicate key is used. Numbers under
    `number_keys` keep their exact value but may be reformatted, which is cheaper.
    """
    text = F.col(json_col)
    keys = [*text_keys, *number_keys]
    schema = StructType([StructField(key, StringType()) for key in keys])
    parsed = F.col("_parsed")
    lossy_flags = [parsed[key].rlike(_MAYBE_REFORMATTED) for key in text_keys]
    lossy_flags += [
        parsed[key].contains(".") & _may_be_long_number(text, key)
        for key in number_keys
    ]

    def get_values(fields: Column) -> Column:
        return F.array(*(fields[key] for key in keys))

    lossless_values = F.zip_with(
        get_values(parsed),
        # Use a higher-order function so the second parse is evaluated once instead of once per key.
        F.transform(F.array(F.from_json(_wrap_scalars(text), schema)), get_values)[0],
        lambda plain, wrapped: F.when(
            wrapped.startswith(_STRING_WRAPPER_PREFIX), plain
        ).otherwise(_unwrap_scalars(wrapped)),
    )
    values = F.when(F.col("_doubtful"), lossless_values).when(
        parsed.isNotNull(), get_values(parsed)
    )
    fields = F.struct(
        *(F.col("_values")[index].alias(key) for index, key in enumerate(keys))
    )
    return (
        evaluate_once(
            _parse_strict(df, text, schema).withColumn(
                "_doubtful", reduce(or_, lossy_flags)
            ),
            _values=values,
        )
        .withColumn("fields", F.when(F.col("_values").isNotNull(), fields))
        .drop("_parsed", "_doubtful", "_values")
    )


def parse_object(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse a single JSON object into `output_col`; null if invalid for `schema`, whose first field must be a string."""
    return evaluate_once(
        _parse_strict(df, F.col(json_col), schema), **{output_col: F.col("_parsed")}
    ).drop("_parsed")


def count_elements(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add `output_col`, the length of the JSON array in `json_col`; null unless it is a single valid array."""
    parsed = F.col("_parsed")
    df = _parse_strict(df, F.col(json_col), ArrayType(StringType()))
    return evaluate_once(
        df, **{output_col: F.when(parsed.isNotNull(), F.size(parsed))}
    ).drop("_parsed")


def explode_elements(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Explode a JSON array, replacing `json_col` with a zero-based `pos` and the element's text in `output_col`.

    The text is compact: no whitespace between tokens, key order and number formatting preserved, and
    non-ASCII characters unescaped. Input that is not a single valid array produces no rows.
    """
    text, parsed = F.col(json_col), F.col("_parsed")
    is_unchanged = (
        F.concat(F.lit("["), F.array_join(parsed, ","), F.lit("]")) == text
    ) & ~text.contains("\\u")
    lossless_elements = F.transform(
        F.from_json(_wrap_scalars(text), "array<string>"),
        lambda element: F.coalesce(_unwrap_scalars(element), F.lit("null")),
    )
    elements = F.when(parsed.isNull() | is_unchanged, parsed).otherwise(
        lossless_elements
    )
    return (
        _parse_strict(df, text, ArrayType(StringType()))
        .select("*", F.posexplode(elements).alias("pos", output_col))
        .drop(json_col, "_parsed")
    )


def explode_key_types(df: DataFrame, json_col: str) -> DataFrame:
    """Return one row per distinct top-level `json_key` of each object, with the `json_type` of its last value.

    Input that is not a single valid object produces one row with a null key and the type `not_object`.
    """
    text = F.col(json_col)
    is_object = F.col("_parsed").isNotNull()
    value = F.col("_member.value")
    keys = F.map_keys("_members")
    entries = F.map_entries("_members")
    deduplicated_entries = F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), entries
    ).otherwise(
        F.filter(
            entries,
            lambda entry, index: ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            ),
        )
    )
    json_type = first_matching_label(
        {
            "not_object": F.col("_member").isNull(),
            "null": value.isNull(),
            "string": value.startswith(_STRING_WRAPPER_PREFIX),
            "number": value.startswith(_WRAPPER_PREFIX),
            "array": value.startswith("["),
            "object": value.startswith("{"),
            "boolean": value.isin("true", "false"),
        }
    )
    return (
        _parse_strict(df, text, StructType([StructField(_MARKER, StringType())]))
        .withColumn(
            "_members",
            F.when(is_object, F.from_json(_wrap_scalars(text), "map<string, string>")),
        )
        .withColumn(
            "_member", F.explode(F.coalesce(deduplicated_entries, F.array(F.lit(None))))
        )
        .select(
            *df.columns,
            F.col("_member.key").alias("json_key"),
            json_type.alias("json_type"),
        )
    )


def normalise_escapes(text: Column) -> Column:
    """Normalise escapes in Spark's JSON output: decode surrogate pairs (e.g. emoji) and lowercase control codes."""

    def normalise_token(token: Column) -> Column:
        decoded = F.from_json(
            F.concat(F.lit('["'), token, F.lit('"]')), "array<string>"
        )[0]
        return (
            F.when(token.rlike(_SURROGATE_PAIR), decoded)
            .when(token.startswith("\\u"), F.lower(token))
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(text, F.lit(_ESCAPE_OR_PLAIN_RUN), 0)
    return F.when(
        text.contains("\\u"), F.array_join(F.transform(tokens, normalise_token), "")
    ).otherwise(text)


def _parse_strict(
    df: DataFrame, text: Column, schema: StructType | ArrayType
) -> DataFrame:
    """Add `_parsed`, null unless the entire text is exactly one valid JSON value of the schema's type."""
    sentinel_key = schema.names[0] if isinstance(schema, StructType) else 0
    sentinel_json = json.dumps(
        {sentinel_key: _END_SENTINEL}
        if isinstance(schema, StructType)
        else [_END_SENTINEL]
    )
    envelope = F.from_json(
        F.concat(F.lit(f'{{"{_MARKER}":['), text, F.lit(f",{sentinel_json}]}}")),
        StructType(
            [
                StructField(_MARKER, ArrayType(schema)),
                StructField("error", StringType()),
            ]
        ),
        _STRICT_JSON_OPTIONS,
    )
    value, next_value = (F.get(F.col("_envelope")[_MARKER], index) for index in (0, 1))
    sentinel = (
        next_value[sentinel_key]
        if isinstance(schema, StructType)
        else F.get(next_value, sentinel_key)
    )
    return (
        df.withColumn("_envelope", envelope)
        .withColumn(
            "_parsed",
            F.when(
                F.col("_envelope.error").isNull() & (sentinel == _END_SENTINEL), value
            ),
        )
        .drop("_envelope")
    )


def _may_be_long_number(text: Column, key: str) -> Column:
    """Check whether the key is followed by a long number anywhere, or could be written with Unicode escapes."""
    return text.rlike(rf'"\Q{key}\E{_LONG_NUMBER_FOLLOWS}') | (
        text.contains("\\u00") & text.rlike(_ASCII_ESCAPE)
    )


def _wrap_scalars(text: Column) -> Column:
    """Wrap number and string values in valid JSON: `1.50` as `["<marker>1.50",""]`, `"a"` as `["<marker>","a"]`."""
    return F.regexp_replace(text, _NEXT_SCALAR, f'$1["{_MARKER}$3","$2"]')


def _unwrap_scalars(text: Column) -> Column:
    return F.regexp_replace(normalise_escapes(text), _WRAPPED_SCALAR, "$1$2")
