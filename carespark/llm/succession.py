"""Look up each document's successor in id order, using a single shuffle and no global window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.llm.corpus import select_id_and_text

_RANGES_PER_PARTITION = 8


def _range_index(lower_bounds: list[int]) -> Column:
    """Binary-search the sorted ``lower_bounds`` for the index of the last one <= ``key``, or 0 if there is none."""
    bounds_sql = f"cast(array({', '.join(f'{bound}L' for bound in lower_bounds)}) AS array<long>)"
    steps = ", ".join(
        str(1 << bit) for bit in range(len(lower_bounds).bit_length(), -1, -1)
    )
    return F.expr(
        f"aggregate(array({steps}), 0, (low, step) -> if(get({bounds_sql}, low + step) <= key, low + step, low))"
    )


def partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Assign documents to id ranges, each ending with a copy of the next range's first document, flagged ``borrowed``.

    The order wraps around, so the first document follows the last. Null ids sort first, and rows with the same id
    are ordered by text. Null texts become empty strings, and only ``doc_id`` and ``text`` are read.
    """
    num_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keyed_df = select_id_and_text(docs).withColumn(
        "key", F.coalesce("doc_id", F.lit(-(2**63)))
    )
    quantiles = ", ".join(f"{i / num_ranges}D" for i in range(num_ranges))
    split_points = (
        keyed_df.selectExpr(
            f"percentile_approx(key, array({quantiles}), {max(10_000, 2 * num_ranges)})"
        ).first()[0]
        or []
    )
    lower_bounds = sorted(
        row[1]
        for row in keyed_df.groupBy(_range_index(split_points).alias("range"))
        .agg(F.min("key"))
        .collect()
    )
    ranged_df = keyed_df.withColumn("range", _range_index(lower_bounds))
    copy_flags = F.when(
        F.col("key").isin(lower_bounds), F.lit([False, True])
    ).otherwise(F.lit([False]))
    exploded_df = ranged_df.withColumn("borrowed", F.explode(copy_flags))
    return exploded_df.withColumn(
        "range", F.expr(f"pmod(range - int(borrowed), {max(len(lower_bounds), 1)})")
    )


def next_doc_value(column: str) -> Column:
    """Return the next document's ``column`` for rows from :func:`partition_by_id_range`; null for ``borrowed`` rows."""
    return F.lead(column).over(
        Window.partitionBy("range").orderBy("borrowed", "doc_id", "text")
    )
