"""Tests for the DICOM and PNG helpers using hand-built bytes. All names and corrupt files are synthetic."""

import io
import json
import struct

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carespark.formats import BadFileError, dicom, png
from tests.dicom_files import EXPLICIT, IMPLICIT, JPEG, encode_element, make_dicom
from tests.png_files import read_png

TAGS = {
    "00080005": ("CS", "ISO_IR 100"),
    "00080008": ("CS", "ORIGINAL\\\\AXIAL"),
    "00080050": ("SH", ""),
    "00082218": ("SQ", []),
    "00100010": ("PN", "Conceição^Ana".encode("latin-1")),
    "00104000": ("LT", "one\\value"),
    "00200013": ("IS", " 7"),
    "00280030": ("DS", "0.5\\nan"),
    "00540220": (
        "SQ",
        [
            {
                "00080104": ("LO", "view"),
                "00540222": ("SQ", [{"00080104": ("LO", "deeper")}]),
            },
            {},
        ],
    ),
}
PIXELS = np.arange(-3, 3, dtype="<i2").reshape(2, 3)


@pytest.mark.parametrize("syntax", [EXPLICIT, IMPLICIT])
@pytest.mark.parametrize("undefined", [False, True])
def test_parses_header_in_every_encoding(syntax, undefined):
    parsed = dicom.parse(
        make_dicom({**TAGS, "60003000": ("OW", b"\1\2")}, None, syntax, undefined)
    )
    nested_sequence = {
        "vr": "SQ",
        "Value": [{"00080104": {"vr": "LO", "Value": ["deeper"]}}],
    }
    assert parsed.header() == {
        "00080005": {"vr": "CS", "Value": ["ISO_IR 100"]},
        "00080008": {"vr": "CS", "Value": ["ORIGINAL", None, "AXIAL"]},
        "00080050": {"vr": "SH"},
        "00082218": {"vr": "SQ", "Value": []},
        "00100010": {"vr": "PN", "Value": [{"Alphabetic": "Conceição^Ana"}]},
        "00104000": {"vr": "LT", "Value": ["one\\value"]},
        "00200013": {"vr": "IS", "Value": [7]},
        "00280030": {"vr": "DS", "Value": [0.5, "nan"]},
        "00540220": {
            "vr": "SQ",
            "Value": [
                {
                    "00080104": {"vr": "LO", "Value": ["view"]},
                    "00540222": nested_sequence,
                },
                {},
            ],
        },
    }
    assert (
        dicom.parse(dicom.encode(parsed.elements, syntax)).elements == parsed.elements
    )


@pytest.mark.parametrize("undefined", [False, True])
def test_file_parses_only_if_truncated_at_element_boundary_or_in_pixel_data(undefined):
    data = make_dicom(TAGS, undefined=undefined)
    element_boundaries = {132} | {
        len(make_dicom(dict(sorted(TAGS.items())[:n]), undefined=undefined))
        for n in range(len(TAGS) + 1)
    }
    pixel_element = encode_element("7FE00010", "OW", bytes(8))
    for length in range(len(data + pixel_element)):
        if length in element_boundaries or length >= len(data) + 4:
            assert dicom.parse((data + pixel_element)[:length]).samples() is None
        else:
            with pytest.raises(BadFileError):
                dicom.parse((data + pixel_element)[:length])


class ByteCountingFile(io.BytesIO):
    fetched = 0

    def read(self, size=-1):
        data = super().read(size)
        self.fetched += len(data)
        return data


@pytest.mark.parametrize("undefined", [False, True])
def test_parsed_header_is_independent_of_initial_read_size(undefined):
    header = make_dicom(TAGS, undefined=undefined)
    data = header + encode_element("7FE00010", "OW", bytes(100_000))
    for initial_read_size in range(1, len(header) + 20):
        file = ByteCountingFile(data)
        assert (
            dicom.parse_header(file, initial_read_size).elements
            == dicom.parse(data).elements
        )
        assert file.fetched <= 2 * (len(header) + 4)
        assert (
            dicom.parse_header(io.BytesIO(header), initial_read_size).elements
            == dicom.parse(data).elements
        )
        with pytest.raises(BadFileError, match="ends inside"):
            dicom.parse_header(io.BytesIO(header[:-3]), initial_read_size)


def test_decodes_pixel_samples():
    assert (
        dicom.parse(make_dicom({}, PIXELS, IMPLICIT)).samples()[0, :, :, 0].tolist()
        == PIXELS.tolist()
    )
    assert dicom.parse(make_dicom({}, PIXELS)[:-1]).samples() is None
    assert dicom.parse(make_dicom({}, PIXELS, JPEG)).samples() is None
    assert dicom.parse(make_dicom({"00280008": ("IS", "2")}, PIXELS)).samples() is None
    assert (
        dicom.parse(make_dicom({}, np.ones((3, 3), np.uint8))).samples().tobytes()
        == b"\1" * 9
    )
    planar_dicom = make_dicom(
        {"00280006": ("US", 1)}, np.arange(6, dtype=np.uint8).reshape(1, 1, 2, 3)
    )
    assert dicom.parse(planar_dicom).samples()[0, 0].tolist() == [[0, 2, 4], [1, 3, 5]]


def test_pixel_element_excludes_trailing_elements():
    fragments = struct.pack("<HH4sI", 0x7FE0, 0x10, b"OB", 0xFFFFFFFF) + struct.pack(
        "<HHI2s", 0xFFFE, 0xE000, 2, b"ab"
    )
    fragments += struct.pack("<HHI", 0xFFFE, 0xE0DD, 0)
    for pixel_element in (fragments, encode_element("7FE00010", "OW", b"abcd")):
        assert (
            dicom.parse(
                make_dicom(TAGS, syntax=JPEG)
                + pixel_element
                + encode_element("7FE11001", "LO", "note")
            ).pixel_element()
            == pixel_element
        )


@given(
    st.lists(st.tuples(st.integers(132, 480), st.integers(0, 255)), max_size=4),
    st.sampled_from([EXPLICIT, IMPLICIT]),
)
def test_corrupt_input_raises_only_bad_file_error(mutations, syntax):
    data = bytearray(make_dicom(TAGS, PIXELS, syntax, undefined=True))
    for offset, value in mutations:
        data[offset % len(data)] = value
    try:
        parsed = dicom.parse(bytes(data))
    except BadFileError:
        return
    json.dumps(parsed.header(), allow_nan=False)
    parsed.samples()
    dicom.encode(parsed.elements, parsed.syntax, parsed.pixel_element())


@pytest.mark.parametrize("channels", [1, 3])
def test_png_encoding_round_trips(channels):
    image = np.random.default_rng(0).integers(0, 256, (5, 4, channels), np.uint8)
    assert (np.array(read_png(png.encode(image)))[..., :3] == image).all()
