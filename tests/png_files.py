"""A byte-by-byte reference PNG encoder and decoder, independent of the library's implementation."""

import struct
import zlib

CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _filter_predictor(filter_type: int, row, prev_row, i: int, pixel_bytes: int) -> int:
    left = row[i - pixel_bytes] if i >= pixel_bytes else 0
    up = prev_row[i]
    upper_left = prev_row[i - pixel_bytes] if i >= pixel_bytes else 0
    return [
        0,
        left,
        up,
        (left + up) // 2,
        min((left, up, upper_left), key=lambda v: abs(left + up - upper_left - v)),
    ][filter_type]


def make_png(
    rows: list[bytes], colour_type: int = 0, bits: int = 8, **chunks: bytes
) -> bytes:
    """Encode raw scanlines as a PNG, cycling through the five filter types."""
    pixel_bytes, filtered = CHANNELS_BY_COLOUR_TYPE[colour_type] * bits // 8, b""
    for y, (row, prev_row) in enumerate(zip(rows, [bytes(len(rows[0])), *rows])):
        filtered += bytes(
            [
                y % 5,
                *[
                    (v - _filter_predictor(y % 5, row, prev_row, i, pixel_bytes)) % 256
                    for i, v in enumerate(row)
                ],
            ]
        )
    header = struct.pack(
        ">IIBBBBB", len(rows[0]) // pixel_bytes, len(rows), bits, colour_type, 0, 0, 0
    )
    payloads = [
        name.encode() + body
        for name, body in {
            "IHDR": header,
            **chunks,
            "IDAT": zlib.compress(filtered),
            "IEND": b"",
        }.items()
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(p) - 4) + p + struct.pack(">I", zlib.crc32(p))
        for p in payloads
    )


def read_png(data: bytes | None) -> list[list[tuple]] | None:
    """Decode an 8-bit PNG into rows of RGBA tuples, or return None if the data is not a complete PNG."""
    if not data or data[1:4] != b"PNG" or b"IEND\xaeB`\x82" not in data:
        return None
    chunks, offset = {}, 8
    while b"IEND" not in chunks:
        length, name = struct.unpack_from(">I4s", data, offset)
        assert struct.unpack_from(">I", data, offset + 8 + length) == (
            zlib.crc32(data[offset + 4 : offset + 8 + length]),
        )
        chunks[name] = chunks.get(name, b"") + data[offset + 8 : offset + 8 + length]
        offset += length + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    pixel_bytes = CHANNELS_BY_COLOUR_TYPE[colour_type]
    filtered = zlib.decompress(chunks[b"IDAT"])
    image = []
    prev_row = bytes(width * pixel_bytes)
    for y in range(height):
        filter_type, *row = filtered[
            y * (width * pixel_bytes + 1) : (y + 1) * (width * pixel_bytes + 1)
        ]
        for offset in range(len(row)):
            row[offset] = (
                row[offset]
                + (
                    prev_row[offset]
                    if filter_type == 2
                    else _filter_predictor(
                        filter_type, row, prev_row, offset, pixel_bytes
                    )
                )
            ) % 256
        pixels = [
            row[offset : offset + pixel_bytes]
            for offset in range(0, len(row), pixel_bytes)
        ]
        pixels = [
            (
                list(chunks[b"PLTE"][3 * p[0] : 3 * p[0] + 3])
                if colour_type == 3
                else p[:1] * 2 * (pixel_bytes < 3) + p
            )
            for p in pixels
        ]
        image.append([tuple([*pixel, 255][:4]) for pixel in pixels])
        prev_row = row
    return image
