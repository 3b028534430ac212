"""Lossless JSON parsing with Spark's variant type.

Spark's parser rejects strings longer than 20 million characters, such as embedded attachments. For large
documents, long strings are extracted into the ``_long`` column and replaced with placeholders. The remaining
*skeleton* is parsed, and the strings are then restored into typed values, variants or JSON text. Variants also
round high-precision numbers and drop trailing zeros, so numbers are quoted when their exact text is needed.

The expression helpers take and return SQL strings. Documents below the size threshold only incur a length check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from carespark.functions.once import evaluate_once

LARGE_TEXT_BYTES = 20_000_000
LONG_STRING_THRESHOLD = 1_000_000
# Variants are limited to 128 MiB. Leave headroom for offsets and keys.
VARIANT_BYTES = 120 << 20
STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'

# Randomly generated per process so that it does not collide with input data.
_MARKER = uuid.uuid4().hex
_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[dD][89abAB]\p{XDigit}{2}\\u\p{XDigit}{4}|\\u\p{XDigit}{4})'
# The _NEXT_* patterns capture the text since the last match, then the next long string value or number. No backtracking.
_NEXT_LONG_STRING_PATTERN = rf'\G((?:[^"]++|"{_CHARACTER_PATTERN}{{0,{LONG_STRING_THRESHOLD}}}+")*+")({_CHARACTER_PATTERN}*+)"(?!\s*:)'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\-0-9]++|"{STRING_BODY_PATTERN}")*+)({_NUMBER_PATTERN})(?=\s*[,\]}}])'
)
# Substitute the long string ``s`` back into ``text``. Spark's ``replace`` would allocate 16 times the string's size.
_RESTORE_STRING_SQL = "array_join(split(text, s.placeholder), s.body)"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure variant parsing to keep the last value of a duplicate key, like most JSON parsers, instead of failing.

    Spark reads this setting at execution time, so it must remain enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def unescape_json_string(body: str) -> str:
    """Return SQL that unescapes a JSON string of any length, given its contents without the enclosing quotes."""
    chunks = f"regexp_extract_all({body}, r'{_CHARACTER_PATTERN}{{1,{LONG_STRING_THRESHOLD}}}+', 0)"
    unescaped = f"""array_join(transform({chunks}, piece -> string(parse_json(format_string('"%s"', piece)))), '')"""
    return f"if(contains({body}, chr(92)), {unescaped}, {body})"


def extract_long_strings(df: DataFrame, text: str) -> DataFrame:
    """Add ``_skeleton`` (JSON with placeholders) and ``_long`` (extracted strings, null unless the JSON is large)."""
    allow_duplicate_json_keys(df.sparkSession)
    is_large = f"octet_length({text}) > {LARGE_TEXT_BYTES}"
    segments = f"""split(regexp_replace({text}, r'{_NEXT_LONG_STRING_PATTERN}', '$1{_MARKER}"'), '{_MARKER}')"""
    skeleton = f"array_join(transform({segments}, (piece, n) -> if(n = 0, piece, concat('{_MARKER}s', n, ';', piece))), '')"
    placeholder = f"concat('{_MARKER}s', n + 1, ';')"
    entry = f"named_struct('placeholder', {placeholder}, 'body', body, 'value', {unescape_json_string('body')})"
    long_strings = f"transform(regexp_extract_all({text}, r'{_NEXT_LONG_STRING_PATTERN}', 2), (body, n) -> {entry})"
    result = f"named_struct('_skeleton', if({is_large}, {skeleton}, {text}), '_long', if({is_large}, {long_strings}, NULL))"
    return df.selectExpr("*", f"inline(array({result}))")


def quote_numbers(text: str) -> str:
    """Return SQL that wraps each JSON number in a marker-prefixed string. :func:`restore_json_text` reverses this."""
    return f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"{_MARKER}n$2"')"""


def restore_json_text(variant: str) -> str:
    """Return SQL that serializes a skeleton node as single-line JSON with its original long strings and numbers."""
    text = f"""regexp_replace(to_json({variant}), '"{_MARKER}n([^"]+)"', '$1')"""
    return f"aggregate(coalesce(_long, array()), {text}, (text, s) -> {_RESTORE_STRING_SQL})"


def restore_typed_value(value: str, kind: DataType) -> str:
    """Return SQL that restores the long strings in a typed value read from a parsed skeleton."""
    if isinstance(kind, StructType):
        fields = (
            f"'{field.name}', {restore_typed_value(f'{value}.`{field.name}`', field.dataType)}"
            for field in kind
        )
        return f"if({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(kind, ArrayType):
        return f"transform({value}, item -> {restore_typed_value('item', kind.elementType)})"
    if isinstance(kind, MapType):
        return f"transform_values({value}, (name, item) -> {restore_typed_value('item', kind.valueType)})"
    if isinstance(kind, StringType):
        # An object or array read as a string is still JSON, so its long strings must stay escaped.
        return f"aggregate(_long, {value}, (text, s) -> if(text = s.placeholder, s.value, {_RESTORE_STRING_SQL}))"
    return restore_variant(value) if isinstance(kind, VariantType) else value


def restore_variant(variant: str) -> str:
    """Return SQL that restores a variant's long strings, nulling the longest if they would exceed ``VARIANT_BYTES``.

    Nodes that contain a placeholder are collected breadth-first and rebuilt bottom-up.
    Within each level, a node is keyed by the first placeholder in its subtree.
    """
    node_key = f"regexp_extract(to_json({{}}), '{_MARKER}s[0-9]+;', 0)".format
    as_map = "try_cast(node AS map<string,variant>)"
    as_array = "try_cast(node AS array<variant>)"
    children = f"flatten(transform(levels[0], node -> coalesce(map_values({as_map}), {as_array}, array())))"
    next_levels = f"if(size(levels[0]) = 0, levels, array_prepend(levels, filter({children}, c -> {node_key('c')} != '')))"
    max_depth = f"least(regexp_count(to_json({variant}), r'[\\[{{]'), 1000)"
    levels = f"aggregate(sequence(0, {max_depth}), array(array({variant})), (levels, level) -> {next_levels})"

    referenced_strings = (
        f"filter(_long, s -> contains(to_json({variant}), s.placeholder))"
    )
    cumulative_bytes = (
        f"aggregate({referenced_strings}, bigint(octet_length(to_json({variant}))), "
        "(total, o) -> total + if(octet_length(o.value) <= octet_length(s.value), octet_length(o.value), 0))"
    )
    leaf = f"get(filter(_long, s -> s.placeholder = string(node) AND {cumulative_bytes} <= {VARIANT_BYTES}), 0).value"
    child = f"coalesce(below[{node_key('c')}], c)"
    rebuilt_node = (
        f"coalesce(to_variant_object(transform_values({as_map}, (name, c) -> {child})), "
        f"to_variant_object(transform({as_array}, c -> {child})), cast({leaf} AS variant), parse_json('null'))"
    )
    rebuilt_level = f"map_from_entries(transform(nodes, node -> struct({node_key('node')}, {rebuilt_node})))"
    root_level = f"aggregate({levels}, cast(map() AS map<string,variant>), (below, nodes) -> {rebuilt_level})"
    return f"if(size(_long) > 0 AND {node_key(variant)} != '', map_values({root_level})[0], {variant})"


def with_parsed_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Parse a JSON column of any size into a variant column using :func:`restore_variant`; null for invalid JSON."""
    parsed_df = extract_long_strings(df, text).select(
        "*", evaluate_once("try_parse_json(_skeleton)", "_parsed")
    )
    return parsed_df.select(
        *df.columns, evaluate_once(restore_variant("_parsed"), name)
    )
