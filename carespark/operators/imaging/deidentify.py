"""De-identify DICOM headers, either in the stored JSON or in the files themselves.

The policy is an allow-list: listed tags are retained or pseudonymised, and all other tags are dropped,
including private and nested ones.
"""

from __future__ import annotations

import hmac
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.formats import BadFileError, dicom, tags
from carespark.functions import headers
from carespark.functions.pseudonyms import (
    PseudonymKey,
    pseudonymize,
    restored,
    cipher_value,
)
from carespark.operators.imaging import reading
from carespark.operators.imaging.redaction import redact_boxes
from carespark.operators.sizing import spread
from carespark.sources import storage
from carespark.sources.files import map_files

# The UIDs that form a copy's output path, followed by the tags pseudonymised and retained by default.
UID_TAGS = (tags.STUDY_UID, tags.SERIES_UID, tags.SOP_INSTANCE_UID)
PSEUDONYMISED_TAGS = (*UID_TAGS, tags.ACCESSION_NUMBER, tags.PATIENT_ID)
RETAINED_TAGS = (tags.STUDY_DATE, tags.SERIES_DATE, tags.STUDY_TIME)
# Tags required by viewers: character set, image type, SOP class, modality, numbering, position and pixel layout.
IMAGE_TAGS = frozenset(
    "00080005 00080008 00080016 00080060 00180050 00180088 00200011 00200013 00200032 00200037 00201041 "
    "00280002 00280004 00280006 00280008 00280010 00280011 00280030 00280100 00280101 00280102 00280103 "
    "00281050 00281051 00281052 00281053".split()
)
# File names are limited to 255 bytes, and the instance UID needs room for an extension.
_MAX_UID_LENGTH = 249


@dataclass(frozen=True)
class TagPolicy:
    """Tags to retain in addition to ``IMAGE_TAGS``, and to pseudonymise in addition to ``UID_TAGS``."""

    kept: tuple[str, ...] = RETAINED_TAGS
    pseudonymised: tuple[str, ...] = PSEUDONYMISED_TAGS

    def __post_init__(self):
        for tag in (*self.kept, *self.pseudonymised):
            if not re.fullmatch(r"[0-9A-F]{8}", tag):
                raise ValueError(f"A tag is eight upper-case hex digits, not {tag!r}")

    @property
    def replaced(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*UID_TAGS, *self.pseudonymised)))

    @property
    def unchanged(self) -> frozenset[str]:
        return IMAGE_TAGS.union(self.kept).difference(self.replaced)


DEFAULT_POLICY = TagPolicy()


def _is_uid(tag: str) -> bool:
    return dicom.KNOWN_VRS.get(tag) == "UI"


def build_crosswalk(
    catalog: DataFrame, key: PseudonymKey, policy: TagPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Map each distinct identifier in the catalog to its pseudonym, with the restored value as a round-trip check.

    The result allows re-identification, so it must be protected as strictly as the key.
    """
    identifiers_df = headers.with_header_fields(
        catalog, **{tag: headers.text(tag) for tag in policy.replaced}
    )
    is_uid = F.col("tag").isin(*filter(_is_uid, policy.replaced))
    return (
        identifiers_df.unpivot([], list(policy.replaced), "tag", "original")
        .dropna()
        .distinct()
        .transform(spread)
        .withColumn("pseudonym", pseudonymize(key, "original", is_uid))
        .withColumns(
            {
                "pseudonym_length": F.length("pseudonym"),
                "restored": restored(key, "pseudonym", is_uid),
            }
        )
    )


def _retain_element(element: Column) -> Column:
    return F.when(F.try_variant_get(element, "$.vr", "string") != "SQ", element)


def _replace_element(tag: str, value: Column) -> Column:
    vr = F.lit(dicom.KNOWN_VRS.get(tag, "LO"))
    values = F.when(value != "", F.array(value))
    return F.when(value.isNotNull(), F.struct(vr.alias("vr"), values.alias("Value")))


def shareable_headers(
    catalog: DataFrame, key: PseudonymKey, policy: TagPolicy = DEFAULT_POLICY
) -> DataFrame:
    """De-identify the catalog's headers for sharing without the files, omitting paths and hashes.

    Pseudonyms match those in de-identified files. Sequences are always dropped, even if the policy retains them.
    """
    retained_fields = {
        tag: headers.variant_field(tag) for tag in sorted(policy.unchanged)
    }
    identifier_fields = {tag: headers.text(tag) for tag in policy.replaced}
    parsed_df = headers.parse_valid_headers(
        catalog, **retained_fields, **identifier_fields
    )
    pseudonymised_df = parsed_df.withColumns(
        {tag: pseudonymize(key, tag, _is_uid(tag)) for tag in identifier_fields}
    )
    element_cols = [
        (
            _retain_element(F.col(tag))
            if tag in retained_fields
            else _replace_element(tag, F.col(tag))
        ).alias(tag)
        for tag in sorted([*retained_fields, *identifier_fields])
    ]
    uid_cols = [
        F.col(tag).alias(name)
        for tag, name in zip(UID_TAGS, ("study_uid", "series_uid", "instance_uid"))
    ]
    return pseudonymised_df.select(
        *uid_cols, F.to_json(F.struct(*element_cols)).alias("meta")
    )


def source_token(key: PseudonymKey, path: str) -> str:
    """Return the HMAC of a path, so that only a key holder can trace a file to its source."""
    return hmac.digest(key.material, path.encode(), "sha256").hex()


def _pseudonymous_file_name(file: dicom.DicomFile, key: PseudonymKey) -> str:
    original_uids = [file.value(tag) or "" for tag in UID_TAGS]
    pseudonyms = [cipher_value(key, uid, is_uid=True) for uid in original_uids]
    if not all(uid.strip(".") for uid in pseudonyms):
        raise BadFileError("study, series or instance UID is absent or malformed")
    if any(uid == original for uid, original in zip(pseudonyms, original_uids)):
        raise BadFileError("study, series or instance UID would be its own pseudonym")
    if max(map(len, pseudonyms)) > _MAX_UID_LENGTH:
        raise BadFileError("study, series or instance UID is too long for a file name")
    return "/".join(pseudonyms) + ".dcm"


def plan_deidentified_copies(
    files: DataFrame, key: PseudonymKey, redact: bool = False
) -> DataFrame:
    """Return each ``path`` with its ``source_token`` and either a pseudonymous ``copy_name`` or a ``skipped`` reason.

    Only headers are read unless ``redact`` is set, in which case files with undecodable pixel data are
    skipped because they can't be redacted.
    """

    def plan_copy(source, path):
        try:
            file = reading.read_file(source) if redact else reading.read_header(source)
            if redact and file.samples() is None:
                raise BadFileError(reading.UNDECODABLE_ERROR)
            yield source_token(key, path), _pseudonymous_file_name(file, key), None
        except BadFileError as exc:
            yield source_token(key, path), None, str(exc)

    return map_files(
        files,
        plan_copy,
        "source_token string, copy_name string, skipped string",
        ["path"],
        keep=["path"],
    )


def write_deidentified_copies(
    files: DataFrame,
    folder: str,
    key: PseudonymKey,
    policy: TagPolicy = DEFAULT_POLICY,
    redact: bool = False,
) -> DataFrame:
    """Apply the policy to each file and write the result to ``folder/copy_name``.

    Pixel data is copied unchanged unless ``redact`` is set, which blanks the boxes in the ``cover`` column.
    Returns only the new ``path``, ``modification_time`` and ``length``, with no source columns.
    """
    retained_tags = policy.unchanged
    pseudonymised_tags = policy.replaced

    def deidentify_elements(file, elements):
        result = {}
        for tag, element in elements.items():
            if tag in pseudonymised_tags and element.vr != "SQ":
                value = cipher_value(
                    key,
                    file.value(tag, item=elements) or "",
                    element.vr == "UI" or tag in UID_TAGS,
                )
                result[tag] = dicom.make_text_element(element.vr, value)
            elif tag in retained_tags and element.vr == "SQ":
                result[tag] = dicom.Element(
                    "SQ", [deidentify_elements(file, item) for item in element.value]
                )
            elif tag in retained_tags:
                result[tag] = element
        return result

    def write_copy(source, copy_name, boxes=None):
        file = reading.read_file(source)
        target = f"{folder}/{copy_name}"
        if redact:
            file, _ = redact_boxes(file, boxes)
        storage.write_bytes(
            target,
            dicom.encode(
                deidentify_elements(file, file.elements),
                file.syntax,
                file.pixel_element(),
            ),
        )
        target_info = storage.file_info(target)
        yield target, target_info.mtime, target_info.size

    input_cols = ["copy_name", "cover"] if redact else ["copy_name"]
    return map_files(
        files,
        write_copy,
        "path string, modification_time timestamp, length bigint",
        input_cols,
        keep=[],
    )
