"""Parse, audit and decode columns of PNG bytes into Spark's four-channel image struct.

Chunk parsing, headers, checksums, palettes and channel reordering use native Spark expressions. Only scanline
decompression, which has no Spark function, runs in Python, and only for structurally valid rows. Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.formats import BadFileError, png
from carespark.functions.once import evaluate_once
from carespark.functions.signatures import PNG_SIGNATURE
from carespark.operators.imaging.render import BGRA_MODE
from carespark.operators.rowwise import flat_map_rows
from carespark.validation import require_column

# Name and stored channel order of each colour type in the PNG spec (Y is grey, I is a palette index).
COLOUR_TYPES = {
    0: ("grey", "Y"),
    2: ("rgb", "RGB"),
    3: ("palette", "I"),
    4: ("grey_alpha", "YA"),
    6: ("rgba", "RGBA"),
}
# Chunks that hold free text or EXIF metadata and may therefore identify a patient.
ANNOTATION_CHUNKS = ("tEXt", "zTXt", "iTXt", "eXIf")
SAMPLE_BITS = (8, 16)
_PALETTE_COLOUR_TYPE = 3
# Each chunk has a 4-byte length and a 4-byte type before its payload, and a 4-byte CRC after it.
_CHUNK_OVERHEAD_BYTES = 12
_CHUNKS_PER_STRIDE = 32


def _read_uint(data: Column, offset: Column | int, size: int = 4) -> Column:
    return F.conv(F.hex(F.substring(data, offset, size)), 16, 10).cast("long")


def _parse_chunks(data: Column) -> Column:
    """Return the ``kind``, ``payload`` and ``checksum`` of each complete chunk, up to and including IEND.

    Each chunk's length gives the offset of the next. Chunks are scanned in fixed-size strides, which limits both
    the no-op iterations after the last chunk and the cost of copying the accumulated offsets.
    """

    def make_state(offset: Column, offsets: Column) -> Column:
        return F.struct(offset.alias("at"), offsets.alias("found"))

    def scan_chunk(state: Column, _: Column) -> Column:
        end = state["at"] + _CHUNK_OVERHEAD_BYTES + _read_uint(data, state["at"])
        is_complete = end <= F.length(data) + 1
        is_last = F.substring(data, state["at"] + 4, 4) == b"IEND"
        offsets = F.when(
            is_complete, F.array_append(state["found"], state["at"])
        ).otherwise(state["found"])
        return F.when(state["at"].isNull(), state).otherwise(
            make_state(F.when(is_complete & ~is_last, end), offsets)
        )

    def scan_stride(state: Column, _: Column) -> Column:
        steps = F.array_repeat(F.lit(0), _CHUNKS_PER_STRIDE)
        initial = make_state(state["at"], empty_offsets)
        next_state = F.aggregate(
            steps,
            initial,
            scan_chunk,
            lambda acc: make_state(acc["at"], F.concat(state["found"], acc["found"])),
        )
        return F.when(state["at"].isNull(), state).otherwise(next_state)

    def read_chunk(offset: Column) -> Column:
        size = _read_uint(data, offset)
        return F.struct(
            F.decode(F.substring(data, offset + 4, 4), "ISO-8859-1").alias("kind"),
            F.substring(data, offset + 8, size).alias("payload"),
            _read_uint(data, offset + 8 + size).alias("checksum"),
        )

    empty_offsets = F.array().cast("array<long>")
    strides = F.array_repeat(
        F.lit(0),
        F.ceil(F.length(data) / (_CHUNK_OVERHEAD_BYTES * _CHUNKS_PER_STRIDE)).cast(
            "int"
        ),
    )
    first_offset = F.lit(len(PNG_SIGNATURE) + 1).cast("long")
    return F.transform(
        F.aggregate(strides, make_state(first_offset, empty_offsets), scan_stride)[
            "found"
        ],
        read_chunk,
    )


def _structure_from_chunks(chunks: Column) -> Column:
    def get_payloads(chunk_type: str) -> Column:
        return F.filter(chunks, lambda chunk: chunk["kind"] == chunk_type)["payload"]

    def concat_payloads(chunk_type: str) -> Column:
        return F.unhex(
            F.array_join(
                F.transform(get_payloads(chunk_type), lambda payload: F.hex(payload)),
                "",
            )
        )

    def has_bad_checksum(chunk: Column) -> Column:
        return (
            F.crc32(F.concat(F.encode(chunk["kind"], "ISO-8859-1"), chunk["payload"]))
            != chunk["checksum"]
        )

    header = F.get(get_payloads("IHDR"), 0)
    error = (
        F.when(chunks.isNull(), "not a PNG image")
        .when(F.size(get_payloads("IEND")) == 0, "PNG image is cut short")
        .when(
            (F.size(get_payloads("IHDR")) != 1) | (F.length(header) != 13),
            "PNG image has no header",
        )
    )
    return F.struct(
        error.alias("error"),
        _read_uint(header, 1).alias("width"),
        _read_uint(header, 5).alias("height"),
        _read_uint(header, 9, 1).cast("int").alias("bits"),
        _read_uint(header, 10, 1).cast("int").alias("colour"),
        (_read_uint(header, 13, 1) != 0).alias("interlaced"),
        F.array_size(chunks).alias("n_chunks"),
        F.array_size(F.filter(chunks, has_bad_checksum)).alias("n_bad_checksums"),
        F.array_size(
            F.filter(chunks, lambda chunk: chunk["kind"].isin(*ANNOTATION_CHUNKS))
        ).alias("n_annotations"),
        concat_payloads("PLTE").alias("palette"),
        concat_payloads("tRNS").alias("transparency"),
        concat_payloads("IDAT").alias("deflated"),
    )


def png_structure(data: Column | str) -> Column:
    """Parse PNG bytes into a struct whose ``error`` field is null only if the file is complete.

    The struct holds the header fields ``width``, ``height``, ``bits``, ``colour`` and ``interlaced``; the counts
    ``n_chunks``, ``n_bad_checksums`` and ``n_annotations``; and the raw bytes of the ``palette``, ``transparency``
    and ``deflated`` scanlines. A truncated file is parsed up to its last complete chunk.
    """

    def parse_chunks_if_png(content: Column) -> Column:
        return F.when(
            F.substring(content, 1, len(PNG_SIGNATURE)) == PNG_SIGNATURE,
            _parse_chunks(content),
        )

    # Bind the bytes and chunks to lambda variables so the bytes are copied from the row once and parsed once.
    return F.transform(
        F.transform(F.array(data), parse_chunks_if_png), _structure_from_chunks
    )[0]


def _with_decoded_samples(df: DataFrame, column: str, keep_samples: bool) -> DataFrame:
    """Replace the PNG column with its ``_md5``, its parsed ``_png`` struct, and its ``_samples`` or an ``_error``."""
    require_column(df, column, "binary")
    other_columns = df.drop(column).columns
    png_struct = F.col("_png")
    channel_counts = F.create_map(
        *(
            F.lit(v)
            for code, (_, channels) in COLOUR_TYPES.items()
            for v in (code, len(channels))
        )
    )
    bytes_per_pixel = (
        F.try_element_at(channel_counts, png_struct["colour"]) * png_struct["bits"] / 8
    ).cast("int")
    is_supported = (
        png_struct["bits"].isin(*SAMPLE_BITS)
        & png_struct["colour"].isin(*COLOUR_TYPES)
        & ~png_struct["interlaced"]
    )
    error = (
        F.when(png_struct["error"].isNotNull(), png_struct["error"])
        .when(
            ~is_supported, "only non-interlaced 8- and 16-bit PNG images are supported"
        )
        .when(
            F.least(png_struct["width"], png_struct["height"]) == 0,
            "PNG image has no pixels",
        )
    )
    num_levels = F.when(
        png_struct["colour"] == _PALETTE_COLOUR_TYPE,
        F.floor(F.length(png_struct["palette"]) / 3),
    ).otherwise(256)

    def decode_row(error, *decode_args):
        try:
            samples = None if error else png.decode_pixel_data(*decode_args)
        except BadFileError as exc:
            samples, error = None, str(exc)
        yield samples if keep_samples else None, error

    parsed_df = df.select(
        *other_columns,
        F.md5(column).alias("_md5"),
        evaluate_once(png_structure(column), "_png"),
    )
    parsed_df = parsed_df.withColumns(
        {"_deflated": png_struct["deflated"], "_png": png_struct.dropFields("deflated")}
    )
    inputs = [
        error,
        F.when(error.isNull(), F.col("_deflated")),
        "_png.height",
        "_png.width",
        bytes_per_pixel,
        num_levels,
    ]
    return flat_map_rows(
        parsed_df,
        decode_row,
        inputs,
        "_samples binary, _error string",
        [*other_columns, "_md5", "_png"],
    )


def _bgra_reorder_regex(channels: str, bits: int) -> Column:
    """Return a ``pixel`` regex matching one hex-encoded pixel and the ``bgra`` replacement that reorders it."""
    group_refs = {channel: f"${group}" for group, channel in enumerate(channels, 1)}
    bgra = "".join(group_refs.get(channel, "$1") for channel in "BGR") + group_refs.get(
        "A", "FF"
    )
    return F.struct(
        F.lit(("(..)" if bits == 8 else "(..)..") * len(channels)).alias("pixel"),
        F.lit(bgra).alias("bgra"),
    )


def _palette_colours(png_struct: Column) -> Column:
    """Return the hex-encoded BGRA value of each palette entry."""

    def to_bgra(rgb: Column, index: Column) -> Column:
        alpha = F.rpad(
            F.hex(F.substring(png_struct["transparency"], index + 1, 1)), 2, "F"
        )
        return F.concat(*(F.substring(rgb, offset, 2) for offset in (5, 3, 1)), alpha)

    return F.transform(
        F.regexp_extract_all(F.hex(png_struct["palette"]), F.lit(".{6}"), 0), to_bgra
    )


def _to_bgra_bytes(png_struct: Column, samples: Column, palette: Column) -> Column:
    """Convert samples to 8-bit BGRA, one scanline at a time so no array exceeds the image's width or height."""
    reorder_regex = F.when(F.lit(False), None)
    for code, (_, channels) in COLOUR_TYPES.items():
        for bits in SAMPLE_BITS:
            reorder_regex = reorder_regex.when(
                (png_struct["colour"] == code) & (png_struct["bits"] == bits),
                _bgra_reorder_regex(channels, bits),
            )
    # Grey and RGB images may define one fully transparent colour key, always stored as 16 bits per channel.
    has_colour_key = png_struct["colour"].isin(0, 2) & (
        F.length(png_struct["transparency"]) > 0
    )
    colour_key = F.hex(png_struct["transparency"])
    colour_key = F.when(
        png_struct["bits"] == 8, F.regexp_replace(colour_key, "..(..)", "$1")
    ).otherwise(colour_key)

    def convert_image(source: Column) -> Column:
        def reorder_channels(hex_digits: Column) -> Column:
            return F.regexp_replace(
                hex_digits, source["order"]["pixel"], source["order"]["bgra"]
            )

        def apply_colour_key(pixel: Column) -> Column:
            return F.concat(
                F.substring(reorder_channels(pixel), 1, 6),
                F.when(pixel == source["key"], "00").otherwise("FF"),
            )

        def apply_palette(pixel: Column) -> Column:
            return F.get(palette, F.conv(F.substring(pixel, 1, 2), 16, 10).cast("int"))

        def convert_scanline(index: Column) -> Column:
            line_size = (F.length(source["samples"]) / png_struct["height"]).cast("int")
            hex_digits = F.hex(
                F.substring(source["samples"], index * line_size + 1, line_size)
            )
            pixels = F.regexp_extract_all(hex_digits, source["order"]["pixel"], 0)
            return (
                F.when(
                    png_struct["colour"] == _PALETTE_COLOUR_TYPE,
                    F.array_join(F.transform(pixels, apply_palette), ""),
                )
                .when(
                    has_colour_key,
                    F.array_join(F.transform(pixels, apply_colour_key), ""),
                )
                .otherwise(reorder_channels(hex_digits))
            )

        return F.unhex(
            F.array_join(
                F.transform(
                    F.sequence(F.lit(0), png_struct["height"] - 1), convert_scanline
                ),
                "",
            )
        )

    image_inputs = F.struct(
        samples.alias("samples"), reorder_regex.alias("order"), colour_key.alias("key")
    )
    return F.transform(F.array(image_inputs), convert_image)[0]


def decode_png_images(
    df: DataFrame, column: str, output_column: str = "image"
) -> DataFrame:
    """Replace a column of PNG bytes with Spark image structs.

    Colours are kept as stored and 16-bit samples are truncated to their high byte. Undecodable rows are dropped;
    use :func:`audit_pngs` to see which ones and why.
    """
    png_struct = F.col("_png")
    image = F.struct(
        F.concat(F.lit("file-"), "_md5", F.lit(".png")).alias("origin"),
        png_struct["height"].cast("int").alias("height"),
        png_struct["width"].cast("int").alias("width"),
        F.lit(4).alias("nChannels"),
        F.lit(BGRA_MODE).alias("mode"),
        _to_bgra_bytes(png_struct, F.col("_samples"), F.col("_colours")).alias("data"),
    )
    decoded_df = _with_decoded_samples(df, column, keep_samples=True).filter(
        F.isnull("_error")
    )
    decoded_df = decoded_df.select(
        "*", evaluate_once(_palette_colours(png_struct), "_colours")
    )
    return decoded_df.select(
        *df.drop(column, output_column).columns, image.alias(output_column)
    )


def audit_pngs(df: DataFrame, column: str) -> DataFrame:
    """Replace a column of PNG bytes with each image's header fields, chunk counts and decoding ``error``, if any.

    No rows are dropped. Bad checksums are counted but don't prevent decoding. ``n_annotations`` counts the text
    and EXIF chunks, which should be reviewed before an image is sent to an external model.
    """
    colour_names = F.create_map(
        *(
            F.lit(value)
            for code, (name, _) in COLOUR_TYPES.items()
            for value in (code, name)
        )
    )
    audit_columns = {
        **{name: F.col("_png")[name] for name in ("width", "height", "bits")},
        "colour": F.try_element_at(colour_names, "_png.colour"),
        **{
            name: F.col("_png")[name]
            for name in ("n_chunks", "n_bad_checksums", "n_annotations")
        },
        "error": F.col("_error"),
    }
    return (
        _with_decoded_samples(df, column, keep_samples=False)
        .withColumns(audit_columns)
        .drop("_md5", "_png", "_samples", "_error")
    )
