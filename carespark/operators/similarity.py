"""An exact edit-distance join that uses signature blocking to compare only near-identical strings.

When split into eight segments, two strings within two edits of each other differ in at most two segments.
They therefore share a signature: a hash of what remains when those segments are masked. An equi-join on
signatures misses no matches, and the number of signatures doesn't grow with string length.

Strings with a long common substring, such as a dose, form a dense bucket under the signature that masks the
rest. The masked parts of a match are also within two edits, so dense buckets are refined using their signatures.
Buckets that stay dense after refinement contain genuinely similar strings, and are handled by a salted join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.operators.joins import salted_join
from carespark.operators.sizing import spread
from carespark.session import write_through
from carespark.validation import require_choice

_NUM_SEGMENTS = 8
_REFINEMENT_ROUNDS = 3
# Refinement multiplies the row count, so it only pays off above this many comparisons per string.
_DENSE_BUCKET_THRESHOLD = 100


def _explode_range(low: Column | int, high: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(low), F.lit(high)))


def _generate_signatures(
    df: DataFrame, text_col: str, max_length_delta: int
) -> DataFrame:
    """Generate a signature for each string, pair of masked segments, and possible length change of those segments.

    Segment boundaries are based on the length before the change, so both sides of a match are split the same way.
    """
    first_segment = F.col("first")
    second_segment = F.col("second")
    first_delta = F.col("first_growth")
    second_delta = F.col("second_growth")
    remaining_delta = max_length_delta - F.abs(first_delta)
    masks = (
        spread(df)
        .withColumn("size", F.length("part"))
        .withColumn("first", _explode_range(0, _NUM_SEGMENTS - 2))
        .withColumn("second", _explode_range(first_segment + 1, _NUM_SEGMENTS - 1))
        .withColumn("first_growth", _explode_range(-max_length_delta, max_length_delta))
        .withColumn("second_growth", _explode_range(-remaining_delta, remaining_delta))
    )
    original_length = F.col("size") - first_delta - second_delta

    def slice_segments(
        start: Column | int,
        end: Column | int,
        offset: Column | int,
        length_delta: Column | int = 0,
    ) -> Column:
        start_pos, end_pos = (
            F.floor(original_length * segment / _NUM_SEGMENTS).cast("int")
            for segment in (start, end)
        )
        return F.substr(
            "part", start_pos + offset + 1, end_pos - start_pos + length_delta
        )

    prefix = slice_segments(0, first_segment, 0)
    middle = slice_segments(first_segment + 1, second_segment, first_delta)
    suffix = slice_segments(
        second_segment + 1, _NUM_SEGMENTS, first_delta + second_delta
    )
    masked = [
        slice_segments(first_segment, first_segment + 1, 0, first_delta),
        slice_segments(second_segment, second_segment + 1, first_delta, second_delta),
    ]
    signature = F.xxhash64(
        "signature",
        original_length,
        first_segment,
        second_segment,
        prefix,
        middle,
        suffix,
    )
    return masks.select(
        text_col, F.concat(*masked).alias("part"), signature.alias("signature")
    )


def _deduplicate_dense_buckets(df: DataFrame) -> DataFrame:
    """Deduplicate rows and keep one of each set of identical buckets, since the rest would produce the same pairs."""
    df = write_through(df.distinct())
    members_hash = F.bit_xor(F.xxhash64("asked", F.isnull("asked"), "known", "part"))
    buckets = df.groupBy("signature").agg(
        members_hash.alias("members"), F.count("*").alias("size")
    )
    unique_buckets = buckets.groupBy("members", "size").agg(
        F.min("signature").alias("signature")
    )
    return write_through(df.join(unique_buckets, "signature", "left_semi"))


def _join_sparse_buckets(sparse_rows: dict[str, list[DataFrame]]) -> DataFrame:
    query_df, reference_df = (
        reduce(DataFrame.unionByName, sparse_rows[name]).drop("part")
        for name in ("asked", "known")
    )
    # Force a sort-merge join: Spark doesn't know each string explodes into hundreds of signatures, and would broadcast.
    return query_df.join(reference_df.hint("merge"), "signature")


def generate_candidate_pairs(
    query_df: DataFrame, reference_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return a superset of the (``asked``, ``known``) pairs within ``max_edits``. May contain duplicates."""
    max_length_deltas = {"asked": 0, "known": max_edits}
    sides = {"asked": query_df, "known": reference_df}
    sides = {
        name: side.selectExpr(name, f"{name} AS part", "0L AS signature")
        for name, side in sides.items()
    }
    sparse_rows = {name: [] for name in sides}
    for _ in range(_REFINEMENT_ROUNDS):
        sides = {
            name: _generate_signatures(side, name, max_length_deltas[name])
            for name, side in sides.items()
        }
        combined_df = sides["asked"].unionByName(
            sides["known"], allowMissingColumns=True
        )
        bucket_stats = combined_df.groupBy("signature").agg(
            F.expr("count(asked) / count(*) * count(known) AS partners")
        )
        dense_buckets = write_through(
            bucket_stats.filter(F.col("partners") > _DENSE_BUCKET_THRESHOLD)
        )
        if dense_buckets.isEmpty():
            return _join_sparse_buckets(
                {name: [*sparse_rows[name], side] for name, side in sides.items()}
            )
        for name, side in sides.items():
            sparse_rows[name].append(side.join(dense_buckets, "signature", "left_anti"))
        dense_rows = _deduplicate_dense_buckets(
            combined_df.join(dense_buckets, "signature", "left_semi")
        )
        sides = {
            name: dense_rows.dropna(subset=[name]).select(name, "part", "signature")
            for name in sides
        }
    dense_pairs = salted_join(
        sides["asked"].drop("part"), sides["known"].drop("part"), ["signature"]
    )
    return _join_sparse_buckets(sparse_rows).unionByName(dense_pairs)


def find_closest_matches(
    query_df: DataFrame, reference_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return the closest ``known`` string within ``max_edits`` of each ``asked`` string, with the distance in ``edits``.

    ``query_df`` has a single ``asked`` column and ``reference_df`` a single ``known`` column, each with distinct
    values. Ties are broken by the ``known`` string that sorts first.
    """
    require_choice("max_edits", max_edits, {1, 2})
    return (
        generate_candidate_pairs(query_df, reference_df, max_edits)
        .select(
            "asked", "known", F.levenshtein("asked", "known", max_edits).alias("edits")
        )
        .filter("edits >= 0")
        .groupBy("asked")
        .agg(F.min(F.struct("edits", "known")).alias("best"))
        .select("asked", "best.known", "best.edits")
    )
