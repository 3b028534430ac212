"""Test helpers that build and parse DICOM and zip files, implemented independently of the library.

All people, identifiers and corrupt files that the tests build with these helpers are synthetic.
"""

from __future__ import annotations

import io
import struct
import warnings
import zipfile

import numpy as np

EXPLICIT = "1.2.840.10008.1.2.1"
IMPLICIT = "1.2.840.10008.1.2"
JPEG = "1.2.840.10008.1.2.4.50"
_LONG_LENGTH_VRS = (b"OB", b"OW", b"SQ", b"UN", b"UT")
_UNDEFINED_LENGTH = 0xFFFFFFFF


def encode_element(
    tag: str, vr: str, value, explicit: bool = True, undefined: bool = False
) -> bytes:
    """Encode one DICOM data element. A sequence's value is a list of dicts that map a tag to ``(vr, value)``."""
    sequence_delimiter = b""
    if vr == "SQ":
        items = [
            b"".join(
                encode_element(t, *v, explicit, undefined)
                for t, v in sorted(item.items())
            )
            for item in value
        ]
        item_delimiter = struct.pack("<HHI", 0xFFFE, 0xE00D, 0) if undefined else b""
        value = b"".join(
            struct.pack(
                "<HHI", 0xFFFE, 0xE000, _UNDEFINED_LENGTH if undefined else len(i)
            )
            + i
            + item_delimiter
            for i in items
        )
        sequence_delimiter = (
            struct.pack("<HHI", 0xFFFE, 0xE0DD, 0) if undefined else b""
        )
    elif vr == "US":
        value = struct.pack("<H", value)
    elif isinstance(value, str):
        value = value.encode()
    value += (b"\0" if vr in ("UI", "OB", "OW") else b" ") * (len(value) % 2)
    tag_bytes = struct.pack("<HH", int(tag[:4], 16), int(tag[4:], 16))
    length = _UNDEFINED_LENGTH if sequence_delimiter else len(value)
    if not explicit:
        return tag_bytes + struct.pack("<I", length) + value + sequence_delimiter
    return (
        tag_bytes
        + vr.encode()
        + (
            struct.pack("<HI", 0, length)
            if vr.encode() in _LONG_LENGTH_VRS
            else struct.pack("<H", length)
        )
        + value
        + sequence_delimiter
    )


def make_dicom(
    tags: dict | None = None,
    pixels: np.ndarray | None = None,
    syntax: str = EXPLICIT,
    undefined: bool = False,
) -> bytes:
    """Build a DICOM file from tags and pixels shaped (rows, columns) or (frames, rows, columns, channels)."""
    elements = {}
    if pixels is not None:
        pixels = pixels[None, :, :, None] if pixels.ndim == 2 else pixels
        elements = {
            "00280002": ("US", pixels.shape[3]),
            "00280008": ("IS", str(pixels.shape[0])),
            "00280010": ("US", pixels.shape[1]),
            "00280011": ("US", pixels.shape[2]),
            "00280100": ("US", pixels.itemsize * 8),
            "00280103": ("US", int(pixels.dtype.kind == "i")),
            "7FE00010": ("OW", pixels.tobytes()),
        }
    elements.update(tags or {})
    body = b"".join(
        encode_element(tag, *elements[tag], syntax != IMPLICIT, undefined)
        for tag in sorted(elements)
    )
    return bytes(128) + b"DICM" + encode_element("00020010", "UI", syntax) + body


def make_slice(
    series_uid: str,
    instance_number: int = 1,
    image_type: str = "ORIGINAL\\PRIMARY\\AXIAL",
    pixels=None,
    **extra_tags,
) -> bytes:
    tags = {
        "00080008": ("CS", image_type),
        "00080018": ("UI", f"{series_uid}.{instance_number}"),
        "00080060": ("CS", "CT"),
        "00100010": ("PN", "Example^Erin"),
        "00100020": ("LO", "MR0000042"),
        "0020000D": ("UI", "2.25.4000001"),
        "0020000E": ("UI", series_uid),
        "00200013": ("IS", str(instance_number)),
    }
    pixels = (
        np.arange(12, dtype="<u2").reshape(3, 4) * instance_number
        if pixels is None
        else pixels
    )
    return make_dicom(
        {
            **tags,
            **{name.removeprefix("t"): value for name, value in extra_tags.items()},
        },
        pixels,
    )


def make_zip(
    members: list[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def extract_objects(path: str, content: bytes) -> list[tuple[str, bytes]]:
    """Return ``(path, bytes)`` for the file or each zip member, skipping directories, dotfiles and unsafe paths."""
    if content[:4] != b"PK\3\4" or not zipfile.is_zipfile(io.BytesIO(content)):
        return [(path, content)]
    archive = zipfile.ZipFile(io.BytesIO(content))
    names = [
        n
        for n in archive.namelist()
        if n[0] != "/" != n[-1]
        and ".." not in n.split("/")
        and n.split("/")[-1][0] != "."
    ]
    return [(f"{path}/{name}", archive.read(name)) for name in names]


class ParsedDicom:
    """A DICOM file parsed in one non-recursive pass. ``raw`` maps each tuple of nested tags to its first value."""

    _SEQUENCES = ("00081115", "00082218", "00101002", "00540220", "00540222")

    def __init__(self, data: bytes):
        self.raw = {}
        self.samples = None
        self.offset = None
        try:
            self.readable = data[128:132] == b"DICM" and self._walk(data)
        except struct.error:
            self.readable = False

    def _walk(self, data: bytes) -> bool:
        pos, sequence_stack = 132, []
        while pos < len(data):
            tag = "{:04X}{:04X}".format(*struct.unpack_from("<HH", data, pos))
            implicit = tag[:4] == "FFFE" or (
                tag[:4] != "0002" and self.text("00020010") == IMPLICIT
            )
            if tag == "7FE00010":
                self._decode(data, pos + (8 if implicit else 12))
                return True
            if implicit:
                (length,), pos = struct.unpack_from("<I", data, pos + 4), pos + 8
            elif data[pos + 4 : pos + 6] in _LONG_LENGTH_VRS:
                (length,), pos = struct.unpack_from("<I", data, pos + 8), pos + 12
            else:
                (length,), pos = struct.unpack_from("<H", data, pos + 6), pos + 8
            key = (*[parent_tag for parent_tag, _ in sequence_stack], tag)
            if tag == "FFFEE0DD":
                sequence_stack.pop()
            elif tag in self._SEQUENCES:
                self.raw.setdefault(key, b"")
                sequence_stack.append((tag, pos + length))
            elif tag[:4] != "FFFE":
                self.raw.setdefault(key, data[pos : pos + length])
                pos += length
            while sequence_stack and sequence_stack[-1][1] == pos:
                sequence_stack.pop()
        return pos == len(data) and not sequence_stack

    def _decode(self, data: bytes, start: int) -> None:
        rows, columns, channels, bits, signed = (
            int.from_bytes(self.raw.get((tag,), b""), "little")
            for tag in ("00280010", "00280011", "00280002", "00280100", "00280103")
        )
        shape = (int(self.text("00280008") or 1), rows, columns, channels)
        pixel_data = data[
            start : start + int.from_bytes(data[start - 4 : start], "little")
        ]
        size = int(np.prod(shape)) * bits // 8
        if self.text("00020010") in (EXPLICIT, IMPLICIT) and 0 < size <= len(
            pixel_data
        ):
            self.samples = np.frombuffer(
                pixel_data[:size], f"<{'ui'[signed]}{bits // 8}"
            ).reshape(shape)
            self.offset = start

    def texts(self, *tags: str) -> list[str] | None:
        codec = "utf-8" if b"192" in self.raw.get(("00080005",), b"") else "latin-1"
        value = self.raw.get(tags, b"").decode(codec).rstrip("\0 ")
        return value.split("\\") if value else None

    def text(self, *tags: str) -> str | None:
        return (self.texts(*tags) or [None])[0]

    @property
    def axial_series(self) -> str | None:
        return (
            self.text("0020000E")
            if self.readable and "AXIAL" in str(self.texts("00080008"))
            else None
        )
