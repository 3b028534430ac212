"""Parse protein structures in the fixed-width PDB format, entirely in the JVM and without a shuffle.

Each structure is a row with ``structure_id`` and ``text`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions.once import evaluate_once
from carespark.functions.paths import decode_file_key
from carespark.sources.listing import read_text_files

# Atom record layout from the PDB format: (first column, last column, type) for each field.
ATOM_FIELDS = {
    "record_name": (1, 6, "string"),
    "serial": (7, 11, "int"),
    "atom_name": (13, 16, "string"),
    "alt_loc": (17, 17, "string"),
    "residue_name": (18, 20, "string"),
    "chain_id": (22, 22, "string"),
    "residue_number": (23, 26, "int"),
    "insertion_code": (27, 27, "string"),
    "x_coord": (31, 38, "double"),
    "y_coord": (39, 46, "double"),
    "z_coord": (47, 54, "double"),
    "occupancy": (55, 60, "double"),
    "b_factor": (61, 66, "double"),
    "element_symbol": (77, 78, "string"),
}
HEADER_FIELDS = {
    "classification": (11, 50),
    "deposition_date": (51, 59),
    "identifier": (63, 66),
}


def _field_sql(line: str, start: int, end: int, type_name: str = "string") -> str:
    """Build SQL to extract and trim columns ``start`` to ``end`` (inclusive). Malformed numbers become null."""
    text_sql = f"trim(substr({line}, {start}, {end - start + 1}))"
    if type_name == "double":
        # A plain cast accepts "NaN", "Infinity" and "1d". Appending "E0" parses only plain decimals, and
        # appending "D" handles values that already have an exponent. This is much faster than a regex.
        decimal_sql, scientific_sql = (
            f"try_cast(concat({text_sql}, '{suffix}') AS double)"
            for suffix in ("E0", "D")
        )
        return f"coalesce({decimal_sql}, if({text_sql} ILIKE '%e%', {scientific_sql}, NULL))"
    return text_sql if type_name == "string" else f"try_cast({text_sql} AS {type_name})"


def _is_record_sql(line: str, record_name: str) -> str:
    return f"{_field_sql(line, 1, 6)} = '{record_name}'"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.pdb`` files in a folder as structures, deriving ``structure_id`` from the file name."""
    files_df = read_text_files(spark, folder, "*.pdb")
    return files_df.select(
        decode_file_key("path").alias("structure_id"), F.col("content").alias("text")
    )


def extract_first_structures(responses: DataFrame) -> DataFrame:
    """Convert folding model responses to structures, using the first element of ``pdbs`` as ``text``."""
    return responses.withColumn("text", F.expr("nullif(get(pdbs, 0), '')")).drop("pdbs")


def _with_model_blocks(structures: DataFrame) -> DataFrame:
    """Add ``_blocks`` (lines split before each MODEL), their model ``_numbers``, and ``models`` that have atoms."""
    model_boundary_regex = r"\n(?=MODEL(?![^ \n])| MODEL)"
    block_texts = F.split(
        F.replace("text", F.lit("\r\n"), F.lit("\n")), model_boundary_regex
    )
    blocks = F.transform(block_texts, lambda text: F.split(text, "\n"))
    model_sql = f"coalesce(if({_is_record_sql('lines[0]', 'MODEL')}, {_field_sql('lines[0]', 11, 14, 'int')}, NULL), 1)"
    has_atoms_sql = f"exists(_blocks[i], line -> {_is_record_sql('line', 'ATOM')})"
    return (
        structures.select("*", evaluate_once(F.coalesce(blocks, F.array()), "_blocks"))
        .selectExpr("*", f"transform(_blocks, lines -> {model_sql}) AS _numbers")
        .selectExpr(
            "*",
            f"sort_array(array_distinct(filter(_numbers, (n, i) -> {has_atoms_sql}))) AS models",
        )
    )


def read_atoms(structures: DataFrame, model: int | None = None) -> DataFrame:
    """Return one typed row per ATOM or HETATM record, with its 1-based ``line_no`` and its ``model``.

    Other columns of ``structures`` are passed through, and malformed numbers become null. If ``model`` is set,
    only that model is parsed, and only for structures in which it has an ATOM record.
    """
    passthrough_cols = [name for name in structures.columns if name != "text"]
    # Starting line number of each block.
    starts_sql = "aggregate(_blocks, array(1), (starts, b) -> array_append(starts, element_at(starts, -1) + size(b)))"
    blocks_df = (
        _with_model_blocks(structures)
        .selectExpr("*", f"{starts_sql} AS _starts")
        .selectExpr("*", "posexplode_outer(_blocks) AS (_block, _lines)")
        .selectExpr(
            *passthrough_cols,
            "models",
            "_numbers[_block] AS model",
            "_starts[_block] AS _start",
            "_lines",
        )
    )
    if model is not None:
        blocks_df = blocks_df.filter(
            (F.col("model") == model) & F.array_contains("models", model)
        )
    return (
        blocks_df.selectExpr(
            *passthrough_cols,
            "model",
            "_start",
            "posexplode(_lines) AS (_offset, _line)",
        )
        .selectExpr(
            *passthrough_cols,
            "_start + _offset AS line_no",
            "model",
            *[
                f"{_field_sql('_line', *layout)} AS {name}"
                for name, layout in ATOM_FIELDS.items()
            ],
        )
        .filter("record_name IN ('ATOM', 'HETATM')")
    )


def read_headers(structures: DataFrame) -> DataFrame:
    """Return each structure's header fields, title, and the numbers of the models that have an ATOM record."""
    titles_sql = f"transform(filter(_lines, line -> {_is_record_sql('line', 'TITLE')}), line -> {_field_sql('line', 11, 80)})"
    return (
        _with_model_blocks(structures)
        .selectExpr("structure_id", "models", "flatten(_blocks) AS _lines")
        .selectExpr(
            "*",
            f"get(filter(_lines, line -> {_is_record_sql('line', 'HEADER')}), 0) AS _header",
        )
        .selectExpr(
            "structure_id",
            *[
                f"nullif({_field_sql('_header', *layout)}, '') AS {name}"
                for name, layout in HEADER_FIELDS.items()
            ],
            f"nullif(array_join(array_remove({titles_sql}, ''), ' '), '') AS title",
            "models",
        )
    )
