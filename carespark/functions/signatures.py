"""File type detection from magic bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DICOM_TYPE = "DICOM medical imaging data"
ZIP_TYPE = "Zip archive data"
ZIP_SIGNATURE = b"PK\x03\x04"
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Description, offset and magic bytes of each known type. The first match takes precedence.
SIGNATURES = (
    (DICOM_TYPE, 128, b"DICM"),
    (ZIP_TYPE, 0, ZIP_SIGNATURE),
    ("PNG image data", 0, PNG_SIGNATURE),
    ("JPEG image data", 0, b"\xff\xd8\xff"),
    ("gzip compressed data", 0, b"\x1f\x8b"),
    ("PDF document", 0, b"%PDF-"),
)
SIGNATURE_BYTES = max(offset + len(magic) for _, offset, magic in SIGNATURES)


def file_type(content: Column | str) -> Column:
    """Return the file type description, or ``'data'`` if unknown. Only the first ``SIGNATURE_BYTES`` bytes are needed."""
    file_type = F.when(F.isnull(content), None)
    for description, offset, magic in SIGNATURES:
        file_type = file_type.when(
            F.substring(content, offset + 1, len(magic)) == magic, description
        )
    return file_type.otherwise("data")
