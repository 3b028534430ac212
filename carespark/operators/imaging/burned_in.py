"""OCR and PII detection for text that is burned into images."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.formats import tags
from carespark.functions import headers
from carespark.functions.text import without_accents
from carespark.operators.imaging.reading import read_and_decode
from carespark.operators.imaging.render import to_8_bits
from carespark.operators.joins import prefilter_by_keys, lookup_join
from carespark.operators.models import ModelLoader
from carespark.sources.files import map_files

BOX_COLUMNS = ("box_left", "box_top", "box_width", "box_height")
BOX_KEY = ("path", *BOX_COLUMNS)
PADDING = 25
# DICOM tags whose values count as PII when they appear in the image, by entity type.
ENTITY_TAGS = {
    "PERSON": (tags.PATIENT_NAME, tags.PHYSICIAN_NAME),
    "ID": (tags.PATIENT_ID, tags.ACCESSION_NUMBER),
    "DATE_TIME": (tags.BIRTH_DATE,),
    "LOCATION": (tags.INSTITUTION,),
}
# Regex patterns that identify a token as PII by its format alone.
ENTITY_PATTERNS = {
    "DATE_TIME": r"\d{4}([-/.])\d\d\1\d\d|\d\d?([-/.])\d\d?\2\d{4}|(19|20)\d\d(0[1-9]|1[0-2])[0-3]\d",
    "EMAIL_ADDRESS": r"[^@\s]+@[^@\s]+\.\w+",
    "PHONE_NUMBER": r"\+\d{9,15}|\(?\d{2,3}\)?[-.]?\d{3,5}[-.]\d{4}",
}


def _normalize_word(label: Column | str) -> Column:
    return F.nullif(F.lower(F.trim(label)), F.lit(""))


def _top_finding_per_box(findings: DataFrame) -> DataFrame:
    """Select the highest-scoring ``finding`` per bounding box, breaking ties by entity type, then PII first."""
    sort_key = "score IS NULL, -score, entity_type, is_pii IS NOT TRUE"
    return findings.groupBy(*BOX_KEY).agg(
        F.expr(f"min(struct({sort_key}, score, is_pii IS TRUE AS is_pii)) AS finding")
    )


def _patient_identifier_words(catalog: DataFrame) -> DataFrame:
    """Return distinct ``(path, word)`` rows for each image's lowercased patient id and name components."""
    name_parts = F.split(F.coalesce(F.lower("name"), F.lit("")), r"\^")
    return (
        headers.with_header_fields(
            catalog, id=headers.PATIENT_ID, name=headers.PATIENT_NAME
        )
        .select(
            "path", F.explode(F.array_append(name_parts, F.lower("id"))).alias("word")
        )
        .filter("word != ''")
        .distinct()
    )


def flag_pii_tokens(
    tokens: DataFrame, findings: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Join each OCR token to the analyzer's top finding with an identical bounding box.

    ``is_pii`` is true if the token matches the patient id or a name component in that image's header.
    Without a ``catalog`` the header check is skipped and ``is_pii`` is false.
    """
    enriched = lookup_join(tokens, _top_finding_per_box(findings), BOX_KEY, "left")
    if catalog is None:
        enriched = enriched.withColumn("in_header", F.lit(False))
    else:
        words = _patient_identifier_words(
            prefilter_by_keys(catalog, tokens, ["path"])
        ).withColumn("in_header", F.lit(True))
        enriched = lookup_join(
            enriched.withColumn("word", _normalize_word("label")),
            words,
            ["path", "word"],
            "left",
        )
    return enriched.selectExpr(
        *tokens.columns,
        "in_header IS TRUE AS is_pii",
        "finding.entity_type AS analyzer_entity_type",
        "finding.score AS analyzer_score",
        "finding.is_pii IS TRUE AS analyzer_is_pii",
    )


def group_tokens_by_image(tokens: DataFrame, output_col: str = "tokens") -> DataFrame:
    """Collect each image's tokens, including duplicates, into an array in reading order (by top, then left)."""
    fields = [
        "box_top",
        "box_left",
        *[c for c in tokens.columns if c not in ("path", "box_top", "box_left")],
    ]
    return tokens.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(output_col)
    )


def _to_padded_greyscale(frame: np.ndarray, padding: int) -> np.ndarray:
    grey = to_8_bits(frame).mean(axis=2).astype(np.uint8)
    background = np.bincount(grey.ravel()).argmax()
    return np.pad(grey, padding, constant_values=background)


def _detect_entity_type(label: Column, header_values: Column | None) -> Column:
    """Return a token's first matching PII entity type, checking header values (if given) before regex patterns."""
    candidates = []
    if header_values is not None:
        # Match accent-insensitively, because overlays and OCR engines often drop accents.
        word = _normalize_word(without_accents(label))
        for entity in ENTITY_TAGS:
            header_words = F.split(
                F.lower(without_accents(header_values[entity])), r"[\s^=]+"
            )
            candidates.append(F.when(F.array_contains(header_words, word), entity))
    for entity, pattern in ENTITY_PATTERNS.items():
        candidates.append(F.when(F.trim(label).rlike(rf"^(?:{pattern})\z"), entity))
    return F.coalesce(*candidates)


def recognise_text(
    files: DataFrame,
    load_reader: ModelLoader,
    padding: int = PADDING,
    use_header: bool = True,
) -> DataFrame:
    """Run OCR on every frame of every decodable file and flag the tokens that are PII.

    ``reader(image)`` receives a frame as a 2D 8-bit greyscale array, with ``padding`` pixels of its background
    shade added so that text at the edge is legible. It yields ``(word, confidence, left, top, width, height)``;
    the bounding boxes returned here are relative to the unpadded frame. ``entity_type`` is detected by regex
    or, with ``use_header``, from the identifiers in the file's header. If the reader fails on a frame, that
    frame produces one row with an ``error``. The result can be used as findings for redaction.
    """

    def ocr_file(reader, source):
        dicom_file, frames = read_and_decode(source)
        if frames is None:
            return
        header_values = [
            (entity, " ".join(dicom_file.value(tag) or "" for tag in entity_tags))
            for entity, entity_tags in ENTITY_TAGS.items()
        ]
        for frame_index, frame in enumerate(frames):
            try:
                tokens = list(reader(_to_padded_greyscale(frame, padding)))
            except Exception as error:
                yield frame_index, *[None] * 7, str(error) or type(error).__name__
                continue
            for label, confidence, left, top, width, height in tokens:
                yield frame_index, label, confidence, left - padding, top - padding, width, height, header_values, None

    box_schema = ", ".join(f"{column} int" for column in BOX_COLUMNS)
    schema = f"frame int, label string, conf double, {box_schema}, _known map<string,string>, error string"
    return (
        map_files(files, ocr_file, schema, setup=load_reader)
        .withColumn(
            "entity_type",
            _detect_entity_type(
                F.col("label"), F.col("_known") if use_header else None
            ),
        )
        .withColumn("is_pii", F.isnotnull("entity_type"))
        .drop("_known")
    )
