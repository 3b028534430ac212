"""Test PNG column decoding against a byte-by-byte reference decoder. All images, names and corrupt files are synthetic."""

import struct
import zlib

import numpy as np

from carespark.operators.imaging import pictures
from carespark.plans.imaging import reports
from tests.png_files import CHANNELS_BY_COLOUR_TYPE, make_png, read_png
from tests.support import assert_rows, read_dataset_rows, physical_plan


def table(spark, files):
    return spark.createDataFrame(list(enumerate(files)), "number int, png binary")


def decode_pictures(spark, files) -> list:
    """Decode each file into rows of RGBA tuples, or None if the decoder drops it."""
    pixels_by_index = {}
    for index, image in pictures.decode_png_images(
        table(spark, files), "png"
    ).collect():
        rgba = np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, 4
        )[..., [2, 1, 0, 3]]
        pixels_by_index[index] = [list(map(tuple, row)) for row in rgba.tolist()]
    return [pixels_by_index.get(index) for index in range(len(files))]


def make_png_from_chunks(*chunks: bytes) -> bytes:
    framed_chunks = (
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in (*chunks, b"IEND")
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def header(width=1, height=1, bits=8, colour=0, interlaced=0) -> bytes:
    return b"IHDR" + struct.pack(
        ">IIBBBBB", width, height, bits, colour, 0, 0, interlaced
    )


def test_decodes_all_colour_types_and_filters(spark):
    files = []
    for colour_type, channels in CHANNELS_BY_COLOUR_TYPE.items():
        for height, width in [(1, 1), (11, 1), (12, 7)]:
            scanlines = np.random.default_rng(colour_type).integers(
                0, 256, (height, width * channels), np.uint8
            )
            files.append(
                make_png(
                    [row.tobytes() for row in scanlines],
                    colour_type,
                    PLTE=bytes(range(256)) * 3,
                )
            )
    assert decode_pictures(spark, files) == list(map(read_png, files))


def test_decodes_transparency_and_16_bit_depth(spark):
    cases = {
        make_png([b"\0\1"], 3, PLTE=b"abcdef", tRNS=b"\7"): [
            [(97, 98, 99, 7), (100, 101, 102, 255)]
        ],
        make_png([b"\5\6"], 0, tRNS=b"\0\6"): [[(5, 5, 5, 255), (6, 6, 6, 0)]],
        make_png([b"\1\2\3\3\2\1"], 2, tRNS=b"\0\3\0\2\0\1"): [
            [(1, 2, 3, 255), (3, 2, 1, 0)]
        ],
        make_png([b"\5\6"] * 5, 0, bits=16): [[(5, 5, 5, 255)]] * 5,
        make_png([b"\5\6\5\7"], 0, bits=16, tRNS=b"\5\7"): [
            [(5, 5, 5, 255), (5, 5, 5, 0)]
        ],
        make_png([bytes(range(8))], 6, bits=16): [[(0, 2, 4, 6)]],
    }
    assert decode_pictures(spark, list(cases)) == list(cases.values())


def test_drops_truncated_and_invalid_files(spark):
    valid_png = make_png([b"abc"] * 3)
    invalid_files = [
        None,
        b"GIF89a",
        make_png([b"\2"], 3, PLTE=b"abc"),
        *[valid_png[:length] for length in range(len(valid_png))],
    ]
    assert decode_pictures(spark, [*invalid_files, valid_png]) == [None] * len(
        invalid_files
    ) + [read_png(valid_png)]
    assert decode_pictures(spark, []) == []


def test_decodes_scanlines_split_across_any_number_of_idat_chunks(spark):
    scanlines = np.random.default_rng(1).integers(0, 256, (40, 50), np.uint8)
    compressed = zlib.compress(b"".join(b"\0" + row.tobytes() for row in scanlines))
    split_png = make_png_from_chunks(
        header(50, 40), *(b"IDAT" + bytes([byte]) for byte in compressed)
    )
    padded_pngs = [
        make_png_from_chunks(header(50, 40), *[b"IDAT"] * count, b"IDAT" + compressed)
        for count in (29, 30, 31, 5000)
    ]
    false_iend_png = (
        make_png_from_chunks(header(50, 40), b"tEXt\0\0\0\0IEND", b"IDAT" + compressed)
        + split_png
    )
    assert (
        decode_pictures(spark, [split_png, *padded_pngs, false_iend_png])
        == [read_png(split_png)] * 6
    )


def test_audit_reports_error_for_each_invalid_png(spark):
    single_pixel_idat = b"IDAT" + zlib.compress(b"\0\1")
    unsupported_error = "only non-interlaced 8- and 16-bit PNG images are supported"
    cases = {
        make_png_from_chunks(header(), single_pixel_idat): None,
        None: "not a PNG image",
        make_png_from_chunks(header(), single_pixel_idat)[
            :-1
        ]: "PNG image is cut short",
        make_png_from_chunks()[:8] + b"\xff" * 30: "PNG image is cut short",
        make_png_from_chunks(single_pixel_idat): "PNG image has no header",
        make_png_from_chunks(
            header(), header(), single_pixel_idat
        ): "PNG image has no header",
        make_png_from_chunks(header(bits=4), single_pixel_idat): unsupported_error,
        make_png_from_chunks(header(colour=5), single_pixel_idat): unsupported_error,
        make_png_from_chunks(
            header(interlaced=1), single_pixel_idat
        ): unsupported_error,
        make_png_from_chunks(
            header(width=0), single_pixel_idat
        ): "PNG image has no pixels",
        make_png_from_chunks(
            header(2**32 - 1, 2**32 - 1), single_pixel_idat
        ): "PNG image data is damaged",
        make_png_from_chunks(header(), b"IDATnoise"): "PNG image data is damaged",
        make_png_from_chunks(
            header(colour=3), b"PLTEabc", single_pixel_idat
        ): "PNG image uses a colour that its palette lacks",
    }
    audit_df = pictures.audit_pngs(table(spark, list(cases)), "png")
    assert_rows(audit_df.select("number", "error"), list(enumerate(cases.values())))
    assert [image is None for image in decode_pictures(spark, list(cases))] == [
        bool(error) for error in cases.values()
    ]


def test_audit_counts_crc_mismatches_and_text_chunks(spark):
    annotated_png = make_png(
        [b"abcd"] * 3, 4, tEXt=b"Author\0Doe", iTXt=b"Title\0\0\0\0\0Chest"
    )
    audit_df = pictures.audit_pngs(
        table(
            spark,
            [annotated_png, annotated_png.replace(b"Doe", b"Roe"), annotated_png[:40]],
        ),
        "png",
    )
    assert_rows(
        audit_df,
        [
            (0, 2, 3, 8, "grey_alpha", 5, 0, 2, None),
            (1, 2, 3, 8, "grey_alpha", 5, 1, 2, None),
            (2, 2, 3, 8, "grey_alpha", 1, 0, 0, "PNG image is cut short"),
        ],
    )


def test_picture_audit_covers_every_request(spark, odd_dir):
    pixels_by_id = {
        row["image_id"]: read_png(row["image"])
        for row in read_dataset_rows(odd_dir, "report_requests")
    }
    audit_by_id = {
        row.image_id: row for row in reports.picture_audit(spark, odd_dir).collect()
    }
    sizes = {
        image_id: None if row.error else (row.height, row.width)
        for image_id, row in audit_by_id.items()
    }
    assert sizes == {
        image_id: rows and (len(rows), len(rows[0]))
        for image_id, rows in pixels_by_id.items()
    }


def test_png_structure_avoids_python_udfs_and_decoding_avoids_shuffle(spark):
    files_df = table(spark, [b""])
    assert "Arrow" not in physical_plan(files_df.select(pictures.png_structure("png")))
    plan = physical_plan(pictures.decode_png_images(files_df, "png"))
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1
