"""FracMinHash (scaled MinHash) text sketches, implemented with native Spark expressions.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Its size grows with the text, so a
short text can be detected inside a very long one, and the sketch of a union is the union of the sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.llm.succession import next_doc_value

SHINGLE_WORDS = 5
# A text with n distinct shingles has an empty sketch with probability (1 - SAMPLE_FRACTION) ** n:
# 1.6% at 10 words, 0.1% at 14.
SAMPLE_FRACTION = 0.5
_HASH_BITS = 48
_HEX_DIGITS = _HASH_BITS // 4
_UNSAMPLED_PREFIX = "="


def sketch(
    text: Column, fraction: float = SAMPLE_FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, sampled hashes of a text's lower-cased word shingles.

    A text shorter than ``shingle_words`` is treated as a single shingle.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction!r}")

    def sample_shingle_hashes(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, shingle_words)), 64 - _HASH_BITS
            ),
        )
        sampled = F.filter(
            hashes,
            lambda value: (value < int(fraction * 2**_HASH_BITS)) & (F.size(words) > 0),
        )
        return F.sort_array(F.array_distinct(sampled))

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0)
    # Bind the words to a lambda argument so they are evaluated once, not once per shingle.
    return F.transform(
        F.array(F.transform(words, lambda word: F.xxhash64(word))),
        sample_shingle_hashes,
    )[0]


def merge(left: Column, right: Column) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query``'s shingles found in ``reference``; null if the ``query`` sketch is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 0 if both sketches are empty."""
    return F.size(F.array_intersect(left, right)) / F.greatest(
        F.size(F.array_union(left, right)), F.lit(1)
    )


def _encode_hashes(hashes: Column) -> Column:
    hex_digits = F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )
    return F.replace(F.base64(F.unhex(hex_digits)), F.lit("\r\n"))


def fingerprint_to_sketch(fingerprint: Column) -> Column:
    """Decode a stored fingerprint into a sketch, so it can be merged and compared without the original text."""
    hex_digits = F.when(fingerprint.startswith(_UNSAMPLED_PREFIX), "").otherwise(
        F.hex(F.unbase64(fingerprint))
    )
    hashes = F.regexp_extract_all(hex_digits, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def with_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    prefix: str = "",
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Add ``sketch``, ``sketch_size`` and ``fingerprint`` (the Base64-encoded hashes, 8 characters each) columns.

    A text too short to retain a hash, including null and empty text, has size 0 and the fingerprint ``=`` followed
    by the hash of the full text, so that unrelated short texts don't compare equal. Duplicate rows are kept, and
    existing columns with those three names are overwritten.
    """
    hashes = F.col(f"{prefix}sketch")
    fallback_fingerprint = F.concat(
        F.lit(_UNSAMPLED_PREFIX),
        F.hex(F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))),
    )
    return (
        docs.withColumn(f"{prefix}sketch", sketch(F.col(text_col), fraction))
        .withColumn(f"{prefix}sketch_size", F.size(hashes))
        .withColumn(
            f"{prefix}fingerprint",
            F.when(F.size(hashes) > 0, _encode_hashes(hashes)).otherwise(
                fallback_fingerprint
            ),
        )
    )


def fingerprint_similarity(prefix: str, other_prefix: str) -> Column:
    """Return 1 if two fingerprints are equal, otherwise the estimated Jaccard similarity of their sketches.

    Requires the columns added by :func:`with_fingerprints` for both prefixes.
    """
    estimate = resemblance(F.col(f"{prefix}sketch"), F.col(f"{other_prefix}sketch"))
    return F.when(
        F.col(f"{prefix}fingerprint") == F.col(f"{other_prefix}fingerprint"), 1.0
    ).otherwise(estimate)


def compare_versions(partitioned_docs: DataFrame) -> DataFrame:
    """Fingerprint each ``text`` and compare it with its ``edited`` version and with the next document.

    The input must come from :func:`succession.partition_by_id_range`. ``near_edited`` and ``near_next`` are
    :func:`fingerprint_similarity` scores; the latter is a baseline for unrelated text. ``contained_in_edited``
    is null where ``sketch_size`` is 0.
    """
    fingerprinted = with_fingerprints(
        with_fingerprints(partitioned_docs), "edited", "edited_"
    )
    with_next = fingerprinted.withColumns(
        {f"next_{name}": next_doc_value(name) for name in ("sketch", "fingerprint")}
    )
    return with_next.filter("NOT borrowed").withColumns(
        {
            "near_edited": fingerprint_similarity("", "edited_"),
            "near_next": fingerprint_similarity("", "next_"),
            "contained_in_edited": containment(F.col("sketch"), F.col("edited_sketch")),
        }
    )
