"""Minimal DICOM reader and writer for cataloging, rendering and de-identifying little-endian files."""

from __future__ import annotations

import base64
import math
import struct
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO, NamedTuple

import numpy as np

from carespark.formats import BadFileError, tags

IMPLICIT_SYNTAX = "1.2.840.10008.1.2"
EXPLICIT_SYNTAX = "1.2.840.10008.1.2.1"
_UNSUPPORTED_SYNTAXES = {"1.2.840.10008.1.2.1.99", "1.2.840.10008.1.2.2"}
_IMPLEMENTATION_UID = "2.25.118523906718353417502264905114386271940"
_PIXEL_DATA = b"\xe0\x7f\x10\x00"
_ITEM = b"\xfe\xff\x00\xe0"
_ITEM_END = b"\xfe\xff\x0d\xe0"
_SEQUENCE_END = b"\xfe\xff\xdd\xe0"
_TRAILING_PADDING_TAG = "FFFCFFFC"
_UNDEFINED_LENGTH = 0xFFFFFFFF
# Large enough to fetch nearly every header in a single read.
_INITIAL_READ_BYTES = 32 << 10

# Value representation (VR) encodings and character set codecs, from the DICOM standard.
_NUMBER_FORMATS = {
    "US": "H",
    "SS": "h",
    "UL": "I",
    "SL": "i",
    "UV": "Q",
    "SV": "q",
    "FL": "f",
    "FD": "d",
}
_BINARY_VRS = {"OB", "OD", "OF", "OL", "OV", "OW", "UN"}
_LONG_LENGTH_VRS = _BINARY_VRS | {"SQ", "SV", "UC", "UR", "UT", "UV"}
_SINGLE_VALUE_TEXT_VRS = {"LT", "ST", "UR", "UT"}
_NAME_COMPONENT_GROUPS = ("Alphabetic", "Ideographic", "Phonetic")
_CODECS = {
    "ISO_IR 100": "latin-1",
    "ISO_IR 101": "iso8859-2",
    "ISO_IR 144": "iso8859-5",
    "ISO_IR 192": "utf-8",
    "GB18030": "gb18030",
}

# VRs of common tags, from the DICOM data dictionary. Implicit VR files omit them; other tags are read as UN.
_TAGS_BY_VR = {
    "CS": "00080005 00080008 00080060 00100040 00180015 00185100 00185101 00200060 00280004",
    "DA": "00080020 00080021 00080022 00080023 00100030",
    "DS": "00180050 00180088 00200032 00200037 00201041 00280030 00281050 00281051 00281052 00281053",
    "IS": "00200011 00200012 00200013 00280008",
    "LO": "00080070 00080080 00080104 00081030 0008103E 00081090 00100020",
    "LT": "00104000 00204000",
    "PN": "00080090 00081050 00081070 00100010",
    "SH": "00080050 00080100 00080102 00081010 00200010",
    "SQ": "00081115 00082218 00101002 00540220 00540222",
    "TM": "00080030 00080031 00080032 00080033",
    "UI": "00080016 00080018 00081150 00081155 0020000D 0020000E 00200052",
    "US": "00280002 00280006 00280010 00280011 00280100 00280101 00280102 00280103",
}
KNOWN_VRS = {
    tag: vr for vr, tag_list in _TAGS_BY_VR.items() for tag in tag_list.split()
}


class _TruncatedHeaderError(BadFileError):
    def __init__(self):
        super().__init__("file ends inside its header")


class Element(NamedTuple):
    """A DICOM data element: a VR and its raw value bytes, or its items for a sequence."""

    vr: str
    value: bytes | list[dict[str, Element]]


class PixelLayout(NamedTuple):
    """File offset, shape (frames, rows, columns, channels) and storage format of uncompressed samples."""

    start: int
    shape: tuple[int, int, int, int]
    sample_type: np.dtype
    is_planar: bool

    @property
    def frame_bytes(self) -> int:
        return math.prod(self.shape[1:]) * self.sample_type.itemsize

    def frames_in(self, data: bytes | memoryview) -> np.ndarray:
        """Return an array view of ``data``, which must contain complete frames."""
        flat, (_, rows, columns, channels) = (
            np.frombuffer(data, self.sample_type),
            self.shape,
        )
        if self.is_planar:
            return flat.reshape(-1, channels, rows, columns).transpose(0, 2, 3, 1)
        return flat.reshape(-1, rows, columns, channels)


def _infer_vr(group: int, element_number: int) -> str:
    """Infer the VR of a tag not in the dictionary: UL for a group length, LO for a private creator, otherwise UN."""
    if element_number == 0:
        return "UL"
    return "LO" if group % 2 and element_number < 0x100 else "UN"


def _read_element(data: bytes, offset: int, explicit: bool) -> tuple[str, Element, int]:
    """Read the data element at ``offset`` and return its tag, the element and the next offset."""
    group, element_number, length = struct.unpack_from("<HHI", data, offset)
    tag = f"{group:04X}{element_number:04X}"
    offset += 8
    if not explicit or group == 0xFFFE:
        vr = KNOWN_VRS.get(tag) or _infer_vr(group, element_number)
    elif (vr := data[offset - 4 : offset - 2].decode("latin-1")) in _LONG_LENGTH_VRS:
        (length,), offset = struct.unpack_from("<I", data, offset), offset + 4
    elif vr.isalpha() and vr.isupper():
        # In the short form, the four bytes read as the length are a 2-byte VR followed by a 2-byte length.
        length >>= 16
    else:
        raise BadFileError("header has an invalid value representation")
    end = None if length == _UNDEFINED_LENGTH else offset + length
    if end is not None and end > len(data):
        raise _TruncatedHeaderError
    if vr != "SQ" and end is not None:
        return tag, Element(vr, data[offset:end]), end
    items, offset = _read_items(data, offset, end, explicit and vr == "SQ")
    return tag, Element("SQ", items), offset


def _at_end(data: bytes, offset: int, end: int | None, delimiter: bytes) -> bool:
    return (
        offset >= end
        if end is not None
        else data.startswith(delimiter, offset) and offset + 8 <= len(data)
    )


def _read_items(
    data: bytes, offset: int, end: int | None, explicit: bool
) -> tuple[list[dict[str, Element]], int]:
    """Read sequence items up to ``end`` (or the delimiter if it is None) and return them with the next offset."""
    items = []
    while not _at_end(data, offset, end, _SEQUENCE_END):
        item_tag, length = struct.unpack_from("<4sI", data, offset)
        if item_tag != _ITEM:
            raise BadFileError("header has a malformed sequence")
        item, offset = {}, offset + 8
        item_end = None if length == _UNDEFINED_LENGTH else offset + length
        while not _at_end(data, offset, item_end, _ITEM_END):
            tag, element, offset = _read_element(data, offset, explicit)
            item[tag] = element
        items.append(item)
        offset += 8 if item_end is None else 0
    return items, offset + 8 if end is None else end


def _parse_number(value: str | float, number_type: type) -> int | float | str:
    """Convert a value to a JSON-compatible number, falling back to a string if it is invalid or non-finite."""
    try:
        return number_type(value) if math.isfinite(float(value)) else str(value)
    except ValueError:
        return value


def _decode_values(element: Element, codec: str) -> list:
    vr, raw = element
    if vr == "SQ" or not raw:
        return list(raw)
    if vr in _NUMBER_FORMATS:
        count = len(raw) // struct.calcsize("<" + _NUMBER_FORMATS[vr])
        return [
            _parse_number(n, type(n))
            for n in struct.unpack_from(f"<{count}{_NUMBER_FORMATS[vr]}", raw)
        ]
    if vr == "AT":
        return [
            f"{group:04X}{number:04X}"
            for group, number in struct.iter_unpack("<HH", raw[: len(raw) // 4 * 4])
        ]
    text = raw.decode(codec, "replace").rstrip(" \0")
    values = [
        value.rstrip(" \0") or None
        for value in ([text] if vr in _SINGLE_VALUE_TEXT_VRS else text.split("\\"))
    ]
    if vr in ("IS", "DS"):
        values = [
            value and _parse_number(value, int if vr == "IS" else float)
            for value in values
        ]
    return values if text else []


def _to_dicom_json(elements: dict[str, Element], codec: str) -> dict:
    header = {}
    for tag, element in elements.items():
        is_overlay = tag.startswith("60") and tag.endswith("3000")
        if tag == tags.PIXEL_DATA or is_overlay:
            continue
        header[tag] = entry = {"vr": element.vr}
        if element.vr == "SQ":
            entry["Value"] = [_to_dicom_json(item, codec) for item in element.value]
        elif element.vr in _BINARY_VRS:
            if element.value:
                entry["InlineBinary"] = base64.b64encode(element.value).decode()
        elif values := _decode_values(element, codec):
            if element.vr == "PN":
                values = [
                    name and dict(zip(_NAME_COMPONENT_GROUPS, name.split("=")))
                    for name in values
                ]
            entry["Value"] = values
    return header


@dataclass
class DicomFile:
    """A parsed file with the top-level elements between the file meta group and the pixel data at ``pixels_at``."""

    data: bytes | bytearray
    syntax: str
    elements: dict[str, Element]
    pixels_at: int
    # Bytes after the pixel data, set when ``data`` holds only the start of the file.
    trailer: bytes | None = None

    @cached_property
    def codec(self) -> str:
        charsets = _decode_values(
            self.elements.get(tags.CHARACTER_SET, Element("CS", b"")), "latin-1"
        )
        return _CODECS.get(str(charsets[0]) if charsets else "", "latin-1")

    def values(self, tag: str, item: dict[str, Element] | None = None) -> list:
        """Return the decoded values of a top-level tag, or of a tag in the given sequence item."""
        element = (self.elements if item is None else item).get(tag)
        return _decode_values(element, self.codec) if element else []

    def value(
        self,
        tag: str,
        expected_type: type | tuple[type, ...] = str,
        item: dict[str, Element] | None = None,
    ):
        """Return the first value of a tag if it is an instance of ``expected_type``, otherwise None."""
        values = self.values(tag, item)
        return values[0] if values and isinstance(values[0], expected_type) else None

    def header(self) -> dict:
        """Return all complete elements as DICOM JSON, including trailing ones but excluding pixel and overlay data."""
        trailer = self.trailer
        trailing_elements = {}
        offset = 0
        if trailer is None:
            trailer = self.data[self.pixels_at + len(self.pixel_element()) :]
        with suppress(BadFileError, struct.error, RecursionError):
            while offset < len(trailer):
                tag, element, offset = _read_element(
                    trailer, offset, self.syntax != IMPLICIT_SYNTAX
                )
                if not tags.PIXEL_DATA < tag < _TRAILING_PADDING_TAG:
                    break
                trailing_elements[tag] = element
        return _to_dicom_json(self.elements | trailing_elements, self.codec)

    def read_trailer(self, file: BinaryIO) -> None:
        """Read the bytes after the pixel data into ``trailer``, seeking past the image or its fragments."""
        file_size = file.seek(0, 2)

        def read_at(offset: int, count: int) -> bytes:
            buffered = self.data[offset : offset + count]
            file.seek(min(offset + len(buffered), file_size))
            return buffered + file.read(count - len(buffered))

        end, _ = self._pixel_value()
        length = int.from_bytes(read_at(end - 4, 4), "little")
        if length == _UNDEFINED_LENGTH:
            while (item := read_at(end, 8)).startswith(_ITEM):
                end += 8 + int.from_bytes(item[4:], "little")
            length = 8
        self.trailer = read_at(end + length, max(file_size - end - length, 0))

    def _pixel_value(self) -> tuple[int, int]:
        """Return the offset and declared length of the pixel data value."""
        start = self.pixels_at + (8 if self.syntax == IMPLICIT_SYNTAX else 12)
        return start, int.from_bytes(self.data[start - 4 : start], "little")

    def layout(self, file_size: int) -> PixelLayout | None:
        """Return the pixel layout, or None if the samples are missing, compressed or truncated given ``file_size``."""
        rows, columns, bits = (
            self.value(tag, int) or 0
            for tag in (tags.ROWS, tags.COLUMNS, tags.BITS_ALLOCATED)
        )
        frames = self.value(tags.FRAME_COUNT, int) or 1
        channels = self.value(tags.SAMPLES_PER_PIXEL, int) or 1
        if self.syntax not in (IMPLICIT_SYNTAX, EXPLICIT_SYNTAX) or bits not in (8, 16):
            return None
        sample_count = frames * rows * columns * channels
        start, length = self._pixel_value()
        if min(frames, rows, columns, channels) < 1 or length == _UNDEFINED_LENGTH:
            return None
        if min(length, file_size - start) < sample_count * bits // 8:
            return None
        sample_type = np.dtype(
            f"<{'i' if self.value(tags.PIXEL_REPRESENTATION, int) else 'u'}{bits // 8}"
        )
        return PixelLayout(
            start,
            (frames, rows, columns, channels),
            sample_type,
            self.value(tags.PLANAR_CONFIGURATION, int) == 1,
        )

    def samples(self) -> np.ndarray | None:
        """Return all samples as a view of ``data`` (writable for a bytearray), or None without a :meth:`layout`."""
        if (layout := self.layout(len(self.data))) is None:
            return None
        return layout.frames_in(
            memoryview(self.data)[layout.start :][
                : layout.shape[0] * layout.frame_bytes
            ]
        )

    def pixel_element(self) -> bytes:
        """Return the raw bytes of the pixel data element, excluding any trailing data."""
        end, length = self._pixel_value()
        if length != _UNDEFINED_LENGTH:
            return self.data[self.pixels_at : end + length]
        while self.data.startswith(_ITEM, end):
            end += 8 + int.from_bytes(self.data[end + 4 : end + 8], "little")
        return self.data[self.pixels_at : end + 8]


def parse(data: bytes) -> DicomFile:
    """Parse a DICOM header. Raises BadFileError if any element before the pixel data is truncated or malformed."""
    if data[128:132] != b"DICM":
        raise BadFileError("not a DICOM file")
    syntax = EXPLICIT_SYNTAX
    elements = {}
    offset = 132
    try:
        while data.startswith(b"\x02\x00", offset):
            tag, element, offset = _read_element(data, offset, explicit=True)
            if tag == tags.TRANSFER_SYNTAX and element.vr == "UI":
                syntax = element.value.decode("latin-1").rstrip(" \0")
        if syntax in _UNSUPPORTED_SYNTAXES:
            raise BadFileError("big-endian and deflated files are not supported")
        while offset < len(data) and not data.startswith(_PIXEL_DATA, offset):
            tag, element, offset = _read_element(
                data, offset, syntax != IMPLICIT_SYNTAX
            )
            elements[tag] = element
    except struct.error:
        raise _TruncatedHeaderError from None
    except RecursionError:
        raise BadFileError("header has sequences nested too deeply") from None
    return DicomFile(data, syntax, elements, offset)


def parse_header(
    file: BinaryIO, initial_read_bytes: int = _INITIAL_READ_BYTES
) -> DicomFile:
    """Like :func:`parse`, but read incrementally from an open file and skip over the pixel data."""
    data = b""
    target_size = max(initial_read_bytes, 132)
    while True:
        data += file.read(target_size - len(data))
        if len(data) < target_size:
            return parse(data)
        with suppress(_TruncatedHeaderError):
            header = parse(data)
            if header.pixels_at < len(data):
                header.data += file.read(max(header.pixels_at + 12 - len(data), 0))
                header.read_trailer(file)
                return header
        target_size *= 2


def make_text_element(vr: str, text: str) -> Element:
    raw = text.encode("ascii", "replace")
    return Element(vr, raw + (b"\0" if vr == "UI" else b" ") * (len(raw) % 2))


def encode_pixel_data_header(length: int) -> bytes:
    """Encode the explicit VR pixel data element header for ``length`` bytes of 8-bit samples."""
    return _PIXEL_DATA + struct.pack("<4sI", b"OB", length)


def _encode_elements(elements: dict[str, Element], explicit: bool) -> bytes:
    parts = []
    for tag, (vr, value) in sorted(elements.items()):
        if vr == "SQ":
            items = [_encode_elements(item, explicit) for item in value]
            value = b"".join(
                _ITEM + struct.pack("<I", len(item)) + item for item in items
            )
        parts.append(struct.pack("<HH", int(tag[:4], 16), int(tag[4:], 16)))
        if explicit:
            parts.append(
                struct.pack(
                    "<4sI" if vr in _LONG_LENGTH_VRS else "<2sH",
                    vr.encode("latin-1"),
                    len(value),
                )
            )
        else:
            parts.append(struct.pack("<I", len(value)))
        parts.append(value)
    return b"".join(parts)


def encode(
    elements: dict[str, Element], syntax: str, pixel_element: bytes = b""
) -> bytes:
    """Encode a complete DICOM file with a zeroed preamble and a file meta group derived only from ``elements``."""
    empty_uid = Element("UI", b"")
    # File meta version, SOP class, SOP instance, transfer syntax and implementation UID; group length is added last.
    meta = {
        "00020001": Element("OB", b"\x00\x01"),
        "00020002": elements.get(tags.SOP_CLASS_UID, empty_uid),
        "00020003": elements.get(tags.SOP_INSTANCE_UID, empty_uid),
        "00020010": make_text_element("UI", syntax),
        "00020012": make_text_element("UI", _IMPLEMENTATION_UID),
    }
    meta["00020000"] = Element(
        "UL", struct.pack("<I", len(_encode_elements(meta, True)))
    )
    return (
        bytes(128)
        + b"DICM"
        + _encode_elements(meta, True)
        + _encode_elements(elements, syntax != IMPLICIT_SYNTAX)
        + pixel_element
    )
