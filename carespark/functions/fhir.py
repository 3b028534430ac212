"""Column expressions for FHIR resources stored as variants or typed structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    NumericType,
    StructType,
)

MONEY_TYPE = DecimalType(18, 2)


def has_only_string_fields(data_type: DataType) -> bool:
    """Return whether a type has no numeric or boolean fields at any nesting level."""
    if isinstance(data_type, StructType):
        return all(has_only_string_fields(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return has_only_string_fields(data_type.elementType)
    return not isinstance(data_type, (NumericType, BooleanType))


def strict_variant_get_sql(variant: str, data_type: DataType, path: str = "$") -> str:
    """Return SQL that extracts ``path`` from a variant as ``data_type``, nulling only the mismatched values.

    A plain cast would coerce ``"12"`` and ``true`` to numbers, so numeric and boolean fields are type-checked.
    """
    cast = f"try_variant_get({variant}, '{path}', '{data_type.simpleString()}')"
    if has_only_string_fields(data_type):
        return cast
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"'{f.name}', {strict_variant_get_sql(variant, f.dataType, f'{path}.{f.name}')}"
            for f in data_type
        )
        return f"if(try_variant_get({variant}, '{path}', 'struct<>') IS NULL, NULL, named_struct({fields}))"
    if isinstance(data_type, ArrayType):
        items = f"try_variant_get({variant}, '{path}', 'array<variant>')"
        return f"transform({items}, item -> {strict_variant_get_sql('item', data_type.elementType)})"
    type_check = (
        "= 'BOOLEAN'"
        if isinstance(data_type, BooleanType)
        else "NOT IN ('BOOLEAN', 'STRING')"
    )
    return f"if(schema_of_variant(try_variant_get({variant}, '{path}')) {type_check}, {cast}, NULL)"


def get_resource_value(
    path: str, data_type: DataType, resource: str = "resource"
) -> Column:
    """Extract a typed field from a variant resource, e.g. ``get_resource_value("total.value", MONEY_TYPE)``."""
    return F.expr(strict_variant_get_sql(resource, data_type, f"$.{path}"))


def get_resource_text(path: str, resource: str = "resource") -> Column:
    """Extract a string field from a variant resource, e.g. ``get_resource_text("code.coding[0].code")``."""
    return F.try_variant_get(resource, f"$.{path}", "string")


def get_first_coding(concept: str, field: str = "code") -> Column:
    """Return a field from the first coding of a CodeableConcept struct, with no fallback to later codings."""
    return F.expr(f"get({concept}.coding, 0).{field}")


def get_reference_label(reference: str) -> Column:
    """Return the ``reference`` field of a Reference struct, falling back to ``display``."""
    return F.expr(f"coalesce({reference}.reference, {reference}.display)")


def parse_reference_id(reference: Column | str) -> Column:
    """Extract the ID from ``urn:uuid:ID``, ``Type/ID`` or ``Type?identifier=SYSTEM|ID``; null if it is empty."""
    for separator in "/:|":
        reference = F.substring_index(reference, separator, -1)
    return F.nullif(reference, F.lit(""))


def get_referenced_id(field: str, resource: str = "resource") -> Column:
    """Extract the target ID from a reference field of a variant resource."""
    return parse_reference_id(get_resource_text(f"{field}.reference", resource))
