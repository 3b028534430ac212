"""Parse FHIR bundles entirely in the JVM.

The input has one row per file, with ``path``, ``modification_time`` and the JSON ``content``. Each file
is parsed once, into one of two layouts: :func:`parse_bundles` returns a row per file with a typed array
per resource type, and :func:`explode_entries` returns a row per resource. Strings may be of any length.
If a JSON object has duplicate keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import chain
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from carespark.functions import exact_json
from carespark.functions.fhir import (
    MONEY_TYPE,
    has_only_string_fields,
    strict_variant_get_sql,
)
from carespark.functions.once import evaluate_once

Schemas = Mapping[str, StructType]


def build_struct(*texts: str, **typed_fields: DataType) -> StructType:
    """Build a struct of the string fields named in ``texts`` followed by ``typed_fields``, as a schema shorthand."""
    fields = {**dict.fromkeys(texts, StringType()), **typed_fields}
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CODEABLE_CONCEPT_SCHEMA = build_struct(
    "text", coding=ArrayType(build_struct("system", "code", "display"))
)
REFERENCE_SCHEMA = build_struct("reference", "display")
IDENTIFIERS_SCHEMA = ArrayType(build_struct("use", "system", "value"))
_NAMES_SCHEMA = ArrayType(build_struct("family", given=ArrayType(StringType())))

STANDARD_SCHEMAS: Schemas = MappingProxyType(
    {
        "Patient": build_struct(
            "id",
            "gender",
            "birthDate",
            identifier=IDENTIFIERS_SCHEMA,
            name=_NAMES_SCHEMA,
            address=ArrayType(build_struct("city", "state")),
        ),
        "Condition": build_struct(
            "id",
            "recordedDate",
            clinicalStatus=CODEABLE_CONCEPT_SCHEMA,
            code=CODEABLE_CONCEPT_SCHEMA,
            subject=REFERENCE_SCHEMA,
        ),
        "Claim": build_struct(
            "id",
            "status",
            "created",
            type=CODEABLE_CONCEPT_SCHEMA,
            patient=REFERENCE_SCHEMA,
            provider=REFERENCE_SCHEMA,
            insurance=ArrayType(build_struct(coverage=REFERENCE_SCHEMA)),
            item=ArrayType(build_struct(productOrService=CODEABLE_CONCEPT_SCHEMA)),
            total=build_struct("currency", value=MONEY_TYPE),
        ),
        "MedicationRequest": build_struct(
            "id",
            "status",
            "intent",
            "authoredOn",
            subject=REFERENCE_SCHEMA,
            requester=REFERENCE_SCHEMA,
            medicationReference=REFERENCE_SCHEMA,
        ),
        "Practitioner": build_struct(
            "id",
            "gender",
            active=BooleanType(),
            name=_NAMES_SCHEMA,
            telecom=ArrayType(build_struct("system", "value", "use")),
        ),
    }
)


def extend_schemas(extensions: Schemas, base: Schemas = STANDARD_SCHEMAS) -> Schemas:
    """Return a copy of ``base`` with extra fields or resource types. Extensions override fields of the same name."""
    extended = dict(base)
    for resource_type, extra_fields in extensions.items():
        extended[resource_type] = StructType(
            list(
                {
                    field.name: field
                    for field in [*base.get(resource_type, []), *extra_fields]
                }.values()
            )
        )
    return MappingProxyType(extended)


# Schemas for the library's own tables. Medications are usually specified inline, as a CodeableConcept.
TABLE_SCHEMAS = extend_schemas(
    {
        "MedicationRequest": build_struct(
            medicationCodeableConcept=CODEABLE_CONCEPT_SCHEMA
        )
    }
)
RESOURCE_TYPES = tuple(TABLE_SCHEMAS)


def prune_schemas(**fields_by_type: str) -> Schemas:
    """Return the table schemas pruned to the given fields, e.g. ``prune_schemas(Patient="id birthDate")``."""
    return {
        resource_type: StructType(
            [TABLE_SCHEMAS[resource_type][name] for name in field_names.split()]
        )
        for resource_type, field_names in fields_by_type.items()
    }


def _parse_entries(
    files: DataFrame, element_type: str, json_sql: str = "_skeleton"
) -> DataFrame:
    """Add ``_entries``: a bundle's resources in entry order, cast to ``element_type``, with long strings extracted.

    The column is null unless the file is a single well-formed JSON object whose ``resourceType`` is ``Bundle``.
    """
    # Wrap the JSON in an array to detect trailing content, since the parsers stop after the first value.
    json_column = evaluate_once(
        f"try_parse_json(concat('[', {json_sql}, ',null]'))", "_json"
    )
    is_valid_sql = (
        "try_variant_get(_json, '$[0].resourceType', 'string') = 'Bundle' "
        "AND is_variant_null(try_variant_get(_json, '$[1]')) AND try_variant_get(_json, '$[2]') IS NULL"
    )
    resources_sql = f"try_variant_get(_json, '$[0].entry', 'array<struct<resource:{element_type}>>').resource"

    # Fall back to one variant per entry for bundles that are too large for a single variant.
    fallback_parse_sql = (
        f"""from_json(concat('[', {json_sql}, ',{{"_end":true}}]'), """
        "'array<struct<resourceType:string,entry:array<variant>,_end:boolean>>', "
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"
    )
    fallback_is_valid_sql = (
        "size(found) = 2 AND found[1]._end AND found[0].resourceType = 'Bundle'"
    )
    fallback_resources_sql = f"transform(found[0].entry, entry -> try_variant_get(entry, '$.resource', '{element_type}'))"
    fallback_sql = f"transform(array({fallback_parse_sql}), found -> if({fallback_is_valid_sql}, coalesce({fallback_resources_sql}, array()), NULL))[0]"

    entries_sql = f"CASE WHEN {is_valid_sql} THEN coalesce({resources_sql}, array()) WHEN _long IS NOT NULL THEN {fallback_sql} END"
    parsed = exact_json.extract_long_strings(files, "content").select("*", json_column)
    return parsed.select(
        *files.columns, "_long", evaluate_once(entries_sql, "_entries")
    )


def _merge_schemas(schemas: Schemas) -> StructType:
    """Merge the fields of all resource types into one struct, so that a bundle's entries need only a single cast.

    A field stays a variant if its type conflicts between schemas, or if it holds numbers, which need a stricter cast.
    """
    merged_fields = {"resourceType": StringType()}
    for field in chain(*schemas.values()):
        can_cast_directly = (
            has_only_string_fields(field.dataType)
            and merged_fields.get(field.name, field.dataType) == field.dataType
        )
        merged_fields[field.name] = (
            field.dataType if can_cast_directly else VariantType()
        )
    return build_struct(**merged_fields)


def _typed_resources_sql(
    resource_type: str, schema: StructType, merged_schema: StructType
) -> str:
    """Build SQL that filters ``_entries`` to one resource type and casts the resources to ``schema``."""
    fields = []
    for field in schema:
        value_sql = f"r.{field.name}"
        is_typed = merged_schema[field.name].dataType == field.dataType
        fields.append(
            f"'{field.name}', {value_sql if is_typed else strict_variant_get_sql(value_sql, field.dataType)}"
        )
    resources_sql = (
        f"filter(coalesce(_entries, array()), r -> r.resourceType = '{resource_type}')"
    )
    return f"transform({resources_sql}, r -> named_struct({', '.join(fields)})) AS `{resource_type}`"


def parse_bundles(
    files: DataFrame,
    types: Collection[str] | None = None,
    schemas: Schemas = TABLE_SCHEMAS,
) -> DataFrame:
    """Return one row per file, with an array column for each resource type, in entry order.

    ``bundle_id`` is a hash of the path and content, so it is stable across runs and tables. Invalid files
    still get a row, with ``valid`` set to false, empty arrays and the raw text in ``rejected_content``.
    """
    selected_schemas = {
        resource_type: schemas[resource_type]
        for resource_type in (schemas if types is None else types)
    }
    merged_schema = _merge_schemas(selected_schemas)
    restored_sql = f"if(size(_long) > 0, {exact_json.restore_typed_value('_entries', ArrayType(merged_schema))}, _entries)"
    return (
        _parse_entries(files, merged_schema.simpleString())
        .select(*files.columns, evaluate_once(restored_sql, "_entries"))
        .selectExpr(
            "md5(concat(path, ':', xxhash64(content))) AS bundle_id",
            "path AS bundle_path",
            "modification_time",
            "_entries IS NOT NULL AS valid",
            "if(_entries IS NULL, content, NULL) AS rejected_content",
            *[
                _typed_resources_sql(resource_type, schema, merged_schema)
                for resource_type, schema in selected_schemas.items()
            ],
        )
    )


def rejected_files(bundles: DataFrame) -> DataFrame:
    """Return the path, modification time and content of invalid bundles, rebalanced to avoid writing small files."""
    invalid = bundles.filter("NOT valid").selectExpr(
        "bundle_path", "modification_time", "rejected_content AS content"
    )
    return invalid.hint("rebalance")


def explode_entry_json(files: DataFrame) -> DataFrame:
    """Return one row per entry, with its resource as minified JSON in ``content``. Numbers are preserved verbatim.

    An invalid file produces a single row with ``valid`` set to false and a null ``entry_index``.
    """
    parsed = _parse_entries(files, "variant", exact_json.quote_numbers("_skeleton"))
    format_row = "named_struct('valid', {}, 'entry_index', {}, 'content', {})".format
    entries_sql = f"transform(_entries, (r, n) -> {format_row('true', 'n', exact_json.restore_json_text('r'))})"
    explode_sql = (
        f"inline(coalesce({entries_sql}, array({format_row('false', 'NULL', 'NULL')})))"
    )
    return parsed.selectExpr("path AS bundle_path", "modification_time", explode_sql)


def explode_entries(
    files: DataFrame, types: Collection[str] | None = None, with_content: bool = False
) -> DataFrame:
    """Return one row per resource in the valid bundles, with the full ``resource`` as a variant.

    ``entry_index`` is the zero-based position in the bundle's unfiltered entry list. ``with_content`` adds the
    ``content`` column of :func:`explode_entry_json`. Variants are limited to 120 MiB, so in larger resources the
    longest strings are null in ``resource``. They are still available from ``content`` and :func:`parse_bundles`.
    """
    if with_content:
        resources = exact_json.with_parsed_json(
            explode_entry_json(files), "content", "resource"
        )
    else:
        restored_sql = f"if(size(_long) > 0, transform(_entries, r -> {exact_json.restore_variant('r')}), _entries)"
        explode_sql = f"posexplode({restored_sql}) AS (entry_index, resource)"
        resources = _parse_entries(files, "variant").selectExpr(
            "path AS bundle_path", "modification_time", explode_sql
        )
    entries = resources.selectExpr(
        "bundle_path",
        "modification_time",
        "entry_index",
        "try_variant_get(resource, '$.resourceType', 'string') AS resource_type",
        "try_variant_get(resource, '$.id', 'string') AS resource_id",
        "resource",
        *(["content"] if with_content else []),
    )
    resource_type = F.col("resource_type")
    return entries.filter(
        resource_type.isNotNull() if types is None else resource_type.isin(*types)
    )


def explode_typed_entries(
    files: DataFrame, types: Collection[str], schemas: Schemas = TABLE_SCHEMAS
) -> DataFrame:
    """Like :func:`explode_entries`, but with a struct column per resource type that is null for other types."""
    struct_exprs = [
        f"if(resource_type = '{resource_type}', {strict_variant_get_sql('resource', schemas[resource_type])}, NULL) AS `{resource_type}`"
        for resource_type in types
    ]
    return explode_entries(files, types).selectExpr("*", *struct_exprs).drop("resource")
