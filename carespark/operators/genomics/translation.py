"""Translate DNA sequences into candidate proteins. Each sequence is scanned in a single pass, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Standard genetic code, indexed by the codon as a base-4 number with BASES as its digits; * marks a stop codon.
BASES = "TCAG"
GENETIC_CODE = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"


def find_protein_candidates(sequences: DataFrame, min_length: int = 0) -> DataFrame:
    """Find the open reading frames of each ``prompt`` plus continuation, in all three frames of both strands.

    A candidate spans from the first start codon after a stop codon (or the start of the strand) to the next stop
    codon. Its ``protein`` has at least ``min_length`` residues, with ``X`` for a codon containing an unknown base.
    ``first_base`` and ``last_base`` are 1-based positions on the forward strand and include the stop codon.
    ``generated_bases`` is the number of its bases that come after the prompt.
    """
    normalized_expr = "regexp_replace(translate(concat_ws('', prompt, sequence), 'acgt', 'ACGT'), '[^ACGT]', 'N')"
    strands = sequences.selectExpr(
        "sequence_id",
        "coalesce(length(prompt), 0) AS given",
        f"{normalized_expr} AS forward",
    ).selectExpr(
        "sequence_id",
        "given",
        "octet_length(forward) AS size",
        "stack(2, '+', forward, '-', reverse(translate(forward, 'ACGT', 'TGCA'))) AS (strand, bases)",
    )
    codons_expr = f"regexp_extract_all(translate(substr(bases, frame + 1), '{BASES}', '0123'), '...', 0)"
    residue_expr = f"if(contains(codon, 'N'), 'X', substr('{GENETIC_CODE}', int(conv(codon, 4, 10)) + 1, 1))"
    stops_expr = "array_compact(transform(residues, (residue, n) -> if(residue = '*', frame + 3 * n + 3, NULL)))"
    proteins_expr = "transform(split(array_join(residues, ''), '[*]'), stretch -> regexp_substr(stretch, 'M.*'))"
    orfs_expr = f"inline(arrays_zip({stops_expr}, {proteins_expr})) AS (stop, protein)"
    orfs = (
        strands.withColumn("frame", F.explode(F.lit([0, 1, 2])))
        .withColumn(
            "residues", F.expr(f"transform({codons_expr}, codon -> {residue_expr})")
        )
        .selectExpr("sequence_id", "strand", "given", "size", orfs_expr)
        .filter(F.isnotnull("stop") & (F.octet_length("protein") >= min_length))
    )
    return orfs.selectExpr(
        "sequence_id",
        "strand",
        "if(strand = '+', stop - 3 * octet_length(protein) - 2, size + 1 - stop) AS first_base",
        "first_base + 3 * octet_length(protein) + 2 AS last_base",
        "protein",
        "greatest(last_base - greatest(first_base - 1, given), 0) AS generated_bases",
    )


def build_folding_requests(candidates: DataFrame) -> DataFrame:
    """Build one folding request per distinct protein, with its SHA-1 as ``sequence_id``, so each is folded once."""
    return candidates.selectExpr(
        "sha1(protein) AS sequence_id", "protein AS full_sequence"
    ).distinct()
