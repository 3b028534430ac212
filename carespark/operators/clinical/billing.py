"""Billing aggregates by claim type and provider, computed from bundle entries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from carespark.functions.fhir import (
    MONEY_TYPE,
    get_referenced_id,
    get_resource_text,
    get_resource_value,
)
from carespark.operators.clinical.versions import get_current_versions
from carespark.operators.ordering import with_descending_rank

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The KLL sketch is exact up to this many values, with a rank error of about 0.04% beyond that.
_SKETCH_SIZE = 8192


def _claim_amounts(entries: DataFrame) -> DataFrame:
    return entries.filter("resource_type = 'Claim'").select(
        get_resource_text("type.coding[0].code").alias("claim_type_cd"),
        get_resource_value("total.value", MONEY_TYPE).alias("amount"),
    )


def claims_by_type(entries: DataFrame) -> DataFrame:
    """Return the number of claim entries and their exact billed total per claim type."""
    return (
        _claim_amounts(entries)
        .groupBy("claim_type_cd")
        .agg(F.count("*").alias("claims"), F.sum("amount").alias("billed"))
    )


def amount_quantiles(
    entries: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return approximate quantiles of the billed amounts per claim type, with the exact count, minimum and maximum.

    Tasks build mergeable KLL sketches over integer cents, so every estimate is an amount that occurs in the data.
    """
    sketches = (
        _claim_amounts(entries)
        .groupBy("claim_type_cd")
        .agg(
            F.count("amount").alias("claims"),
            F.min("amount").alias("smallest"),
            F.max("amount").alias("largest"),
            F.expr(
                f"kll_sketch_agg_bigint(bigint(amount * 100), {_SKETCH_SIZE}) AS cents"
            ),
        )
    )
    quantile_exprs = [
        f"cast(kll_sketch_get_quantile_bigint(cents, {probability}D) * 0.01 AS {MONEY_TYPE.simpleString()}) AS `{name}`"
        for name, probability in quantiles.items()
    ]
    return sketches.filter("claims > 0").selectExpr(
        "claim_type_cd", "claims", "smallest", *quantile_exprs, "largest"
    )


def provider_billing(entries: DataFrame) -> DataFrame:
    """Rank providers by the total billed on their current, non-cancelled claims.

    Claims and practitioners are combined in one aggregation instead of a join, so a high-volume provider
    is partially aggregated within each task before the shuffle.
    """
    current = get_current_versions(
        entries,
        Claim={
            "provider_id": get_referenced_id("provider"),
            "patient_id": get_referenced_id("patient"),
            "status": get_resource_text("status"),
            "amount": get_resource_value("total.value", MONEY_TYPE),
        },
        Practitioner={
            "provider_id": F.col("resource_id"),
            "active": get_resource_value("active", BooleanType()),
        },
    )
    providers = (
        current.filter(
            "provider_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled'"
        )
        .groupBy("provider_id")
        .agg(
            F.expr("bool_or(resource_type = 'Practitioner') AS listed"),
            F.expr("max(active) AS active"),
            F.expr("count_if(resource_type = 'Claim') AS claims"),
            F.expr("count(DISTINCT patient_id) AS patients"),
            F.expr("coalesce(sum(amount), 0) AS billed"),
            F.expr("max(amount) AS largest_claim"),
        )
    )
    return with_descending_rank(
        providers.filter("claims > 0"), "billed", "billing_rank"
    )
