"""Operators on DNA prompts and their model-generated continuations.

Input columns are ``sequence_id``, ``prompt``, ``sequence`` and ``sampled_probs``. Each sequence is split in
a single pass rather than indexed by position, so the cost is linear in its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.validation import require_choice, require_positive

# Number of bases per line, and the minimum probability for a base to be labelled confident.
LINE_LENGTH = 30
CONFIDENCE_THRESHOLD = 0.4


def _confidence_label(threshold: float) -> Column:
    return F.expr(
        f"CASE WHEN probability >= {threshold}D THEN 'confident'"
        " WHEN probability IS NULL THEN 'unscored' ELSE 'uncertain' END"
    ).alias("confidence")


def with_full_sequence(sequences: DataFrame) -> DataFrame:
    """Add ``full_sequence`` (prompt plus continuation) and ``full_probs``, with exactly one element per base.

    The probability is null for prompt bases and for bases past the end of ``sampled_probs``.
    """
    probs_expr = "slice(coalesce(sampled_probs, array()), 1, _made)"
    return (
        sequences.selectExpr(
            "*",
            "coalesce(length(prompt), 0) AS prompt_length",
            "coalesce(length(sequence), 0) AS _made",
        )
        .selectExpr(
            "*",
            "concat_ws('', prompt, sequence) AS full_sequence",
            f"concat(array_repeat(double(NULL), prompt_length), {probs_expr},"
            f" array_repeat(double(NULL), _made - size({probs_expr}))) AS full_probs",
        )
        .drop("_made")
    )


def split_into_lines(sequences: DataFrame, length: int = LINE_LENGTH) -> DataFrame:
    """Split each full sequence and its probabilities into fixed-length lines. The last line may be shorter."""
    require_positive(length=length)
    lines = F.regexp_extract_all("full_sequence", F.lit(f"(?s).{{1,{length}}}"), 0)
    return (
        with_full_sequence(sequences)
        .select(
            "sequence_id",
            "full_probs",
            F.posexplode(lines).alias("line_index", "bases"),
        )
        .selectExpr(
            "sequence_id",
            "line_index",
            f"line_index * {length} AS line_offset",
            "bases",
            f"slice(full_probs, line_index * {length} + 1, length(bases)) AS probabilities",
        )
    )


def base_confidence(
    sequences: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return one row per base, with its model probability and confidence label."""
    return (
        with_full_sequence(sequences)
        .filter("full_sequence != ''")
        .selectExpr(
            "sequence_id",
            "prompt_length",
            "full_probs",
            "posexplode(split(full_sequence, '')) AS (position, base)",
        )
        .selectExpr(
            "sequence_id",
            "position",
            "base",
            "position < prompt_length AS in_prompt",
            "full_probs[position] AS probability",
        )
        .select("*", _confidence_label(threshold))
    )


def adjacent_base_pairs(
    sequences: DataFrame,
    length: int = LINE_LENGTH,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Return one row per pair of adjacent bases in a line, with the mean of their non-null probabilities."""
    first_prob = "probabilities[i]"
    second_prob = "probabilities[i + 1]"
    return (
        split_into_lines(sequences, length)
        .filter("length(bases) > 1")
        .selectExpr("*", "explode(sequence(0, length(bases) - 2)) AS i")
        .selectExpr(
            "sequence_id",
            "line_offset + i AS position",
            "line_index",
            "substr(bases, i + 1, 2) AS pair",
            f"coalesce(({first_prob} + {second_prob}) / 2, {first_prob}, {second_prob}) AS probability",
        )
        .select("*", _confidence_label(threshold))
    )


def generation_scores(
    sequences: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return each sequence's count of scored generated bases, their mean probability and the confident fraction."""
    scores_expr = "array_compact(slice(coalesce(sampled_probs, array()), 1, coalesce(length(sequence), 0)))"
    return sequences.selectExpr("sequence_id", f"{scores_expr} AS scores").selectExpr(
        "sequence_id",
        "size(scores) AS scored_bases",
        "try_divide(aggregate(scores, 0D, (total, p) -> total + p), size(scores)) AS mean_probability",
        f"try_divide(size(filter(scores, p -> p >= {threshold}D)), size(scores)) AS confident_share",
    )


def _kmers(sequence_expr: str, order: int) -> str:
    """Build a SQL expression that extracts all overlapping ACGT-only k-mers of length ``order`` + 1."""
    return f"regexp_extract_all({sequence_expr}, '(?=([ACGT]{{{order + 1}}}))', 1)"


def fit_background_model(sequences: DataFrame, order: int = 3) -> DataFrame:
    """Fit a Markov model to the prompts.

    Each row holds a k-mer (``run``) and the ``log_probability`` of its last base given the preceding ones.
    Counts use add-one (Laplace) smoothing, so the model has exactly 4 ** (order + 1) rows.
    """
    require_choice("order", order, range(8))
    all_kmers = sequences.sparkSession.range(
        4 ** (order + 1), numPartitions=1
    ).selectExpr(
        f"translate(lpad(conv(id, 10, 4), {order + 1}, '0'), '0123', 'ACGT') AS run"
    )
    counts = (
        sequences.selectExpr(f"explode({_kmers('upper(prompt)', order)}) AS run")
        .union(all_kmers)
        .groupBy("run")
        .count()
    )
    return counts.selectExpr(
        "run",
        f"ln(count / sum(count) OVER (PARTITION BY left(run, {order}))) AS log_probability",
    )


def score_continuations(sequences: DataFrame, order: int = 3) -> DataFrame:
    """Score each continuation by its mean log probability under a background model fitted to all prompts."""
    sequence_expr = f"concat_ws('', right(upper(prompt), {order}), upper(sequence))"
    return (
        sequences.selectExpr(
            "sequence_id", f"explode_outer({_kmers(sequence_expr, order)}) AS run"
        )
        .join(F.broadcast(fit_background_model(sequences, order)), "run", "left")
        .groupBy("sequence_id")
        .agg(
            F.count("run").cast("int").alias("scored_bases"),
            F.avg("log_probability").alias("mean_log_probability"),
        )
    )
