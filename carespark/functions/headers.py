"""Extract values from DICOM headers stored as JSON strings.

A :class:`HeaderField` describes one value to extract. :func:`with_header_fields` parses each header once, using
a schema pruned to the requested tags, so the rest of the JSON is skipped rather than materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.formats import tags
from carespark.functions.once import evaluate_once

# Read values as strings regardless of their JSON type, so that one type mismatch doesn't invalidate the others.
_ELEMENT_SCHEMA = "struct<vr:string,Value:array<string>>"
# A DICOM date and time, with a capture group for each component from year to second.
_DATETIME_PATTERN = (
    r"^(?!0000)(\d{4})(\d\d)(\d\d) ([01]\d|2[0-3])([0-5]\d)([0-5]\d(?:\.\d{1,6})?)\z"
)


class HeaderField(NamedTuple):
    """A top-level header key, the Spark type to parse it as, and a function that extracts the value."""

    key: str
    parsed_as: str
    read: Callable[[Column], Column]


def _first_value(element: Column) -> Column:
    return F.nullif(F.get(element["Value"], 0), F.lit(""))


def text(tag: str) -> HeaderField:
    """Return a field for the first value of a tag; null if it is missing or empty."""
    return HeaderField(tag, _ELEMENT_SCHEMA, _first_value)


def text_or_empty_field(tag: str) -> HeaderField:
    """Return a field for the first value of a tag; ``''`` if the tag is present but empty, null if it is missing."""

    def read(element: Column) -> Column:
        return F.when(element.isNotNull(), F.coalesce(_first_value(element), F.lit("")))

    return HeaderField(tag, _ELEMENT_SCHEMA, read)


def texts(tag: str) -> HeaderField:
    """Return a field for all values of a tag."""
    return HeaderField(tag, _ELEMENT_SCHEMA, lambda element: element["Value"])


def contains_field(tag: str, substring: str) -> HeaderField:
    """Return a field that checks whether any value of a tag contains ``substring`` (case-sensitive)."""
    # Backslash is the DICOM value delimiter, so it never appears within a value.
    return HeaderField(
        tag,
        _ELEMENT_SCHEMA,
        lambda element: F.concat_ws("\\", element["Value"]).contains(substring),
    )


def variant_field(tag: str) -> HeaderField:
    """Return a field for a tag's entire element, including its VR and values, as a variant."""
    return HeaderField(tag, "variant", lambda element: element)


def integer_field(tag: str) -> HeaderField:
    """Return a field for the first value of a tag as an integer, accepting decimal notation such as ``3.0``."""
    return HeaderField(
        tag,
        _ELEMENT_SCHEMA,
        lambda element: _first_value(element).try_cast("double").try_cast("int"),
    )


def person_name_field(tag: str) -> HeaderField:
    """Return a field for the alphabetic representation of a tag's first person name, e.g. ``Family^Given``."""

    def read(element: Column) -> Column:
        return F.nullif(
            F.get_json_object(_first_value(element), "$.Alphabetic"), F.lit("")
        )

    return HeaderField(tag, _ELEMENT_SCHEMA, read)


def nested_text_field(sequence_tag: str, tag: str) -> HeaderField:
    """Return a field for the first value of ``tag`` in the first item of a sequence."""

    def read(element: Column) -> Column:
        item = F.from_json(_first_value(element), f"`{tag}` {_ELEMENT_SCHEMA}")
        return _first_value(item[tag])

    return HeaderField(sequence_tag, _ELEMENT_SCHEMA, read)


def metadata_field(key: str, type_name: str = "string") -> HeaderField:
    """Return a field for a metadata key that the catalog stores alongside the tags, such as ``hash`` or ``img_max``."""
    return HeaderField(key, "string", lambda value: value.try_cast(type_name))


IMAGE_TYPE = texts(tags.IMAGE_TYPE)
IS_AXIAL = contains_field(tags.IMAGE_TYPE, "AXIAL")
INSTANCE_UID = text(tags.SOP_INSTANCE_UID)
STUDY_DATE = text(tags.STUDY_DATE)
SERIES_DATE = text(tags.SERIES_DATE)
CONTENT_DATE = text(tags.CONTENT_DATE)
STUDY_TIME = text(tags.STUDY_TIME)
CONTENT_TIME = text(tags.CONTENT_TIME)
ACCESSION_NUMBER = text(tags.ACCESSION_NUMBER)
MODALITY = text(tags.MODALITY)
STUDY_DESCRIPTION = text(tags.STUDY_DESCRIPTION)
SERIES_DESCRIPTION = text(tags.SERIES_DESCRIPTION)
ANATOMIC_REGION = nested_text_field(tags.ANATOMIC_REGION, tags.CODE_MEANING)
PATIENT_NAME = person_name_field(tags.PATIENT_NAME)
PATIENT_ID = text(tags.PATIENT_ID)
STUDY_UID = text(tags.STUDY_UID)
SERIES_UID = text(tags.SERIES_UID)
INSTANCE_NUMBER = integer_field(tags.INSTANCE_NUMBER)
PROJECTION = nested_text_field(tags.PROJECTION, tags.CODE_MEANING)
HASH = metadata_field("hash")
IMG_MIN = metadata_field("img_min", "double")
IMG_MAX = metadata_field("img_max", "double")


def _with_parsed_header(
    df: DataFrame, header: str, fields: Mapping[str, HeaderField]
) -> DataFrame:
    """Add a column per field, plus ``_header``, which is null unless the input is a single well-formed JSON object."""
    fields_ddl = ",".join(
        dict.fromkeys(f"`{field.key}`:{field.parsed_as}" for field in fields.values())
    )
    # Spark returns partial results for malformed JSON. To detect this, wrap the header in an array
    # followed by a sentinel, which the parser only reaches if the entire header is well formed.
    with_sentinel = F.concat(F.lit("["), F.col(f"`{header}`"), F.lit(',{"_end":true}]'))
    items = F.from_json(
        with_sentinel,
        f"array<struct<{fields_ddl},_end:boolean>>",
        {"allowSingleQuotes": "false"},
    )
    return (
        df.select("*", evaluate_once(items, "_items"))
        .selectExpr(
            "*",
            "if(size(_items) = 2 AND get(_items, 1)._end, get(_items, 0), NULL) AS _header",
        )
        .withColumns(
            {
                name: field.read(F.col(f"_header.`{field.key}`"))
                for name, field in fields.items()
            }
        )
    )


def with_header_fields(
    df: DataFrame, header: str = "meta", /, **fields: HeaderField
) -> DataFrame:
    """Add a column per field from the JSON in column ``header``; tag values are null for null or malformed JSON."""
    return _with_parsed_header(df, header, fields).drop("_items", "_header")


def parse_valid_headers(
    df: DataFrame, header: str = "meta", /, **fields: HeaderField
) -> DataFrame:
    """Like :func:`with_header_fields`, but drop rows whose header is null or malformed JSON."""
    return (
        _with_parsed_header(df, header, fields)
        .filter("_header IS NOT NULL")
        .drop("_items", "_header")
    )


def dicom_timestamp(date: Column | str, time: Column | str) -> Column:
    """Combine a ``yyyyMMdd`` date and an ``HHmmss[.ffffff]`` time into a UTC timestamp; null if either is invalid."""
    datetime_str = F.concat(date, F.lit(" "), time)
    iso_str = F.regexp_replace(datetime_str, _DATETIME_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return F.when(datetime_str.rlike(_DATETIME_PATTERN), iso_str.try_cast("timestamp"))
