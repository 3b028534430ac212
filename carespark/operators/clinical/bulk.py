"""Export resources as self-contained NDJSON lines, as required by FHIR Bulk Data.

Within a bundle, resources reference each other by ``urn:uuid:ID``, which cannot be resolved outside it. These
references are rewritten to ``Type/ID``. Lines are compact JSON, so a regex can match references at any depth.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions.exact_json import (
    STRING_BODY_PATTERN,
    unescape_json_string,
    with_parsed_json,
)
from carespark.operators.clinical.versions import RESOURCE_KEY, VERSION_COLUMNS
from carespark.operators.joins import lookup_join
from carespark.operators.ordering import latest_per_key
from carespark.session import write_through
from carespark.sources.bundles import explode_entry_json

_REFERENCE_PATTERN = r'(?<=[{,]"reference":")'
_LOCAL_PREFIX = "urn:uuid:"
_LOCAL_REFERENCE_PATTERN = rf'{_LOCAL_PREFIX}(?<=[{{,]"reference":"{_LOCAL_PREFIX})'
_ENTRY_KEY = ["bundle_path", "entry_index"]


class BulkExport(NamedTuple):
    """``lines`` has each resource's key and ``content``; ``issues`` lists skipped entries and unresolved references."""

    lines: DataFrame
    issues: DataFrame


def _non_empty_string_field(field: str) -> Column:
    value = f"try_variant_get(resource, '$.{field}')"
    return F.expr(
        f"if(schema_of_variant({value}) = 'STRING', nullif(string({value}), ''), NULL)"
    )


def _with_resource_key(df: DataFrame) -> DataFrame:
    """Add the resource type and id parsed from ``content``. Each is null unless it is a non-empty string."""
    key_columns = {
        "resource_type": _non_empty_string_field("resourceType"),
        "resource_id": _non_empty_string_field("id"),
    }
    return (
        with_parsed_json(df, "content", "resource")
        .withColumns(key_columns)
        .drop("resource")
    )


def _rewrite_local_references() -> Column:
    """Return ``content`` with the prefix replaced for each local reference whose position is in the ``types`` map."""
    escaped_type = "regexp_replace(to_json(array(types[place])), r'^..|..$', '')"
    prefix = f"CASE WHEN place = 0 THEN '' WHEN types[place] IS NULL THEN '{_LOCAL_PREFIX}' ELSE {escaped_type} || '/' END"
    segments = f"transform(split(content, r'{_LOCAL_REFERENCE_PATTERN}'), (piece, place) -> {prefix} || piece)"
    return F.expr(f"if(types IS NULL, content, array_join({segments}, '')) AS content")


def build_bulk_export(files: DataFrame) -> BulkExport:
    """Export the current version of every resource in the bundle files, of any type, with local references resolved.

    A local reference is rewritten if exactly one resource across all bundles has its id. Deduplication and
    reference resolution use only the keys; the result is joined back to the JSON content once.
    """
    target_ids = f"transform(regexp_extract_all(content, r'{_LOCAL_REFERENCE_PATTERN}({STRING_BODY_PATTERN})'), id -> {unescape_json_string('id')})"
    entries = write_through(
        _with_resource_key(explode_entry_json(files)).withColumn(
            "targets", F.expr(target_ids)
        )
    )
    current = write_through(
        latest_per_key(
            entries.dropna(subset=RESOURCE_KEY).drop("content"),
            RESOURCE_KEY,
            VERSION_COLUMNS,
        )
    )

    target_lookup = current.groupBy(F.col("resource_id").alias("target")).agg(
        F.count("*").alias("owners"), F.min("resource_type").alias("target_type")
    )
    references = current.selectExpr(
        *_ENTRY_KEY, "posexplode(targets) AS (place, target)"
    )
    joined_refs = write_through(
        lookup_join(references, target_lookup, ["target"], "left")
    )
    type_map = F.expr(
        "map_from_entries(collect_list(struct(place + 1, target_type))) AS types"
    )
    resolved = current.select(*_ENTRY_KEY).join(
        joined_refs.filter("owners = 1").groupBy(*_ENTRY_KEY).agg(type_map),
        _ENTRY_KEY,
        "left",
    )

    skipped_entries = entries.filter(
        "resource_type IS NULL OR resource_id IS NULL"
    ).selectExpr(
        *_ENTRY_KEY,
        "CASE WHEN NOT valid THEN 'file is not a valid bundle'"
        " WHEN coalesce(content, 'null') = 'null' THEN 'entry has no resource'"
        " WHEN resource_type IS NULL THEN 'resource has no type' ELSE 'resource has no id' END AS issue",
    )
    unresolved_refs = joined_refs.filter("owners IS DISTINCT FROM 1").selectExpr(
        *_ENTRY_KEY,
        "if(owners IS NULL, 'no resource has that id', 'several resources have that id') AS issue",
        f"'{_LOCAL_PREFIX}' || target AS reference",
    )
    issues = skipped_entries.unionByName(unresolved_refs, allowMissingColumns=True)
    return BulkExport(
        entries.join(resolved, _ENTRY_KEY).select(
            *RESOURCE_KEY, _rewrite_local_references()
        ),
        issues,
    )


def profile_export_lines(lines: DataFrame) -> DataFrame:
    """Return each line's key, ``content``, sorted ``reference_values``, and metrics to reconcile it with its source.

    ``leaves`` counts its strings, numbers, booleans and nulls; ``text_bytes`` is the total UTF-8 size of those strings.
    """
    references = (
        f"regexp_extract_all(content, r'{_REFERENCE_PATTERN}{STRING_BODY_PATTERN}', 0)"
    )
    tokens = rf"""regexp_extract_all(content, r'"{STRING_BODY_PATTERN}":?|[^"\[\]{{}},]++', 0)"""
    text_bytes = f"""if(startswith(leaf, '"'), octet_length({unescape_json_string("substr(leaf, 2, length(leaf) - 2)")}), 0)"""
    leaves = F.expr(f"filter({tokens}, token -> NOT endswith(token, ':'))")
    return (
        _with_resource_key(lines.select("content"))
        .withColumn("leaves", leaves)
        .selectExpr(
            *RESOURCE_KEY,
            "content",
            f"sort_array(transform({references}, link -> {unescape_json_string('link')})) AS reference_values",
            "bigint(size(leaves)) AS leaves",
            f"aggregate(leaves, 0L, (total, leaf) -> total + {text_bytes}) AS text_bytes",
        )
    )
