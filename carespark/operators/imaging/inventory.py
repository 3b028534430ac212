"""Summary statistics, completeness checks and duplicate detection for the image catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.functions import headers
from carespark.functions.once import evaluate_once
from carespark.operators.joins import lookup_join
from carespark.operators.ordering import latest_per_key
from carespark.session import cut_lineage, write_through

# Ordering used to deduplicate by path: latest modification time, with ties broken by greatest length, then header.
ROW_VERSION_COLUMNS = ("modification_time", "length", "meta")
# HyperLogLog sketches with 2^14 buckets have about 0.8% error, and are nearly exact at low cardinality.
_SKETCH_BITS = 14


def get_latest_fields(catalog: DataFrame, **fields: headers.HeaderField) -> DataFrame:
    """Return the modification time, length and requested header fields of the latest row for each path.

    Headers make up nearly all of the catalog's size, so only the requested fields are shuffled. The full
    header is used as a tiebreaker only when rows have the same time and length but differ in those fields,
    and is re-read for just the affected paths.
    """
    parsed_df = headers.with_header_fields(
        catalog.select("path", *ROW_VERSION_COLUMNS), **fields
    )
    fields_expr = f"struct({', '.join(fields)})"
    # Among the rows with the latest time and greatest length, "high" holds the maximum fields and "low" the
    # minimum. Bitwise NOT reverses the sort order of time and length.
    latest_df = cut_lineage(
        parsed_df.groupBy("path")
        .agg(
            F.expr(
                f"max(struct(modification_time, length, {fields_expr} AS fields)) AS high"
            ),
            F.expr(
                f"min(struct(~unix_micros(modification_time), ~length, {fields_expr} AS fields)) AS low"
            ),
        )
        .selectExpr(
            "path",
            "high.modification_time",
            "high.length",
            "high.fields.*",
            "high.fields != low.fields AS tied",
        )
    )
    resolved_df = latest_df.filter("NOT tied").drop("tied")
    tied_paths_df = latest_df.filter("tied").select("path")
    if tied_paths_df.isEmpty():
        return resolved_df
    tied_rows_df = lookup_join(
        catalog.select("path", *ROW_VERSION_COLUMNS),
        write_through(tied_paths_df),
        ["path"],
        "left_semi",
    )
    return resolved_df.unionByName(
        headers.with_header_fields(
            latest_per_key(tied_rows_df, ["path"], ROW_VERSION_COLUMNS), **fields
        ).drop("meta")
    )


def summarize_catalog(catalog: DataFrame) -> DataFrame:
    """Return one row with the patient count, file count and size of the ``.dcm`` files, as numbers and as text."""
    files_df = headers.with_header_fields(
        catalog.filter("path LIKE '%.dcm'"), patient_name=headers.PATIENT_NAME
    )
    metrics_df = files_df.selectExpr(
        "count(DISTINCT patient_name) AS patient_count",
        "count(*) AS num_dicoms",
        f"sum(length) / {1024**3} AS total_size_in_gb",
        "try_divide(sum(length), count(length)) AS avg_size_in_bytes",
    )
    format_exprs = [
        f"format_number({name}, {1 if name == 'total_size_in_gb' else 0}) AS {name}_text"
        for name in metrics_df.columns
    ]
    return metrics_df.selectExpr("*", *format_exprs)


def monthly_estimates(catalog: DataFrame) -> DataFrame:
    """Roll up files, bytes and approximate distinct patients, studies and series by modality and UTC month.

    HyperLogLog sketches are built once at the finest grain, then merged to produce the totals.
    """
    id_fields = {
        "patients": headers.PATIENT_ID,
        "studies": headers.STUDY_UID,
        "series": headers.SERIES_UID,
    }
    month_expr = "left(string(date_from_unix_date(int(floor(unix_seconds(modification_time) / 86400)))), 7)"
    sketches_df = (
        headers.with_header_fields(catalog, modality=headers.MODALITY, **id_fields)
        .groupBy(
            F.expr("coalesce(modality, 'unknown')").alias("modality"),
            F.expr(month_expr).alias("month"),
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("total_bytes"),
            *[F.hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in id_fields],
        )
    )
    # A zero-valued placeholder row ensures that an empty catalog still gets a grand total.
    placeholder_df = catalog.sparkSession.sql(
        "SELECT '' AS modality, '' AS month, 0L AS files, 0L AS total_bytes"
    )
    return (
        sketches_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("modality", "month")
        .agg(
            F.sum("files").alias("files"),
            F.sum("total_bytes").alias("total_bytes"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_fields
            ],
        )
        .filter("files > 0 OR modality IS NULL")
        .fillna("all", ["modality", "month"])
    )


def series_inventory(catalog: DataFrame) -> DataFrame:
    """Return one row per study and series, flagging whether slices are numbered from 1 with no gaps or duplicates."""
    files_df = get_latest_fields(
        catalog,
        study_uid=headers.STUDY_UID,
        series_uid=headers.SERIES_UID,
        patient_id=headers.PATIENT_ID,
        modality=headers.MODALITY,
        instance_uid=headers.INSTANCE_UID,
        number=headers.INSTANCE_NUMBER,
    )
    return (
        files_df.filter("series_uid IS NOT NULL")
        .groupBy("study_uid", "series_uid")
        .agg(
            F.expr("min(patient_id) AS patient_id"),
            F.expr("min(modality) AS modality"),
            F.expr("count(*) AS files"),
            F.expr("sum(length) AS total_bytes"),
            F.expr("count(DISTINCT instance_uid) AS instances"),
            F.expr("min(number) AS first_number"),
            F.expr("max(number) AS last_number"),
            F.expr("count(DISTINCT number) AS numbers"),
        )
        .selectExpr(
            "* EXCEPT (numbers)",
            "coalesce(bigint(last_number) - first_number + 1 - numbers, 0) AS missing_numbers",
            "first_number <=> 1 AND last_number <=> numbers AND numbers = instances AS complete",
        )
    )


def study_list(catalog: DataFrame) -> DataFrame:
    """Return one row per study, using the latest row for each path. Conflicting values resolve to the minimum."""
    study_fields = {
        "patient_id": headers.PATIENT_ID,
        "patient_name": headers.PATIENT_NAME,
        "study_date": headers.STUDY_DATE,
        "accession_number": headers.ACCESSION_NUMBER,
        "description": headers.STUDY_DESCRIPTION,
    }
    files_df = get_latest_fields(
        catalog,
        study_uid=headers.STUDY_UID,
        series_uid=headers.SERIES_UID,
        modality=headers.MODALITY,
        **study_fields,
    )
    return (
        files_df.filter("study_uid IS NOT NULL")
        .groupBy("study_uid")
        .agg(
            *[F.min(name).alias(name) for name in study_fields],
            F.sort_array(F.collect_set("modality")).alias("modalities"),
            F.count_distinct("series_uid").alias("series"),
            F.count("*").alias("files"),
            F.sum("length").alias("total_bytes"),
        )
    )


def find_duplicate_files(catalog: DataFrame) -> DataFrame:
    """Return one row per file whose hash matches an earlier file's, with the earliest file as ``keep_path``."""
    files_df = get_latest_fields(catalog, hash=headers.HASH).filter("hash IS NOT NULL")
    originals_df = files_df.groupBy("hash").agg(
        F.expr("count(*) AS copies"),
        F.expr("min(struct(modification_time, path)).path AS keep_path"),
    )
    duplicates_df = lookup_join(files_df, originals_df.filter("copies > 1"), ["hash"])
    return duplicates_df.filter("path != keep_path").select(
        "path", "hash", "length", "keep_path", "copies"
    )


def find_duplicate_groups(catalog: DataFrame) -> DataFrame:
    """Return one row per hash shared by multiple files, with the duplicate paths and the bytes they waste.

    A group's paths must fit in a single row. :func:`find_duplicate_files` returns the same data without that limit.
    """
    return (
        find_duplicate_files(catalog)
        .groupBy("hash", "copies", "keep_path")
        .agg(
            F.sort_array(F.collect_list("path")).alias("extra_paths"),
            F.sum("length").alias("wasted_bytes"),
        )
    )


def profile_tags(catalog: DataFrame, header_col: str = "meta") -> DataFrame:
    """Count the headers in which each top-level tag, known or not, is present and populated, per modality."""
    # String values aren't needed and may exceed the JSON parser's length limit, so blank them first.
    string_pattern = r'(?:[^"\\]++|\\.)*+'
    stripped_json = F.regexp_replace(
        "meta",
        rf'("vr"\s*:\s*"{string_pattern}"|"{string_pattern}"\s*:)|("){string_pattern}(")',
        "$1$2$3",
    )
    # Append a sentinel, which the parser reaches only if the entire header is well formed.
    json_with_sentinel = F.concat(F.lit("["), stripped_json, F.lit(',{"_end":""}]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element_expr = "from_json(_header[key], 'vr string, Value array<string>')"
    elements_expr = f"transform(array_distinct(map_keys(_header)), key -> struct(key, {element_expr}))"
    # Each header also emits a row with a null tag, so the same pass counts the headers per modality.
    usage_df = cut_lineage(
        headers.with_header_fields(
            catalog.select(F.col(f"`{header_col}`").alias("meta")),
            modality=headers.MODALITY,
        )
        .select(
            "modality",
            evaluate_once(
                F.from_json(
                    json_with_sentinel, "array<map<string,string>>", strict_options
                ),
                "_items",
            ),
        )
        .select(
            "modality",
            evaluate_once(
                "if(size(_items) = 2 AND get(_items, 1)['_end'] = '', _items[0], NULL)",
                "_header",
            ),
        )
        .selectExpr(
            "modality", f"inline(array_append({elements_expr}, NULL)) AS (tag, element)"
        )
        .groupBy("modality", "tag", "element.vr")
        .agg(
            F.expr("count(*) AS present"),
            F.expr("count_if(size(element.Value) > 0) AS filled"),
        )
    )
    header_counts_df = usage_df.filter("tag IS NULL").selectExpr(
        "struct(modality) AS group", "present AS headers"
    )
    tag_counts_df = (
        usage_df.filter(F.col("tag").rlike(r"^\p{XDigit}{8}\z"))
        .groupBy(F.struct("modality").alias("group"), "tag")
        .agg(
            F.min("vr").alias("vr"),
            F.sum("present").alias("present"),
            F.sum("filled").alias("filled"),
        )
    )
    return lookup_join(tag_counts_df, header_counts_df, ["group"]).selectExpr(
        "group.modality",
        "tag",
        "vr",
        "contains('13579BDFbdf', substr(tag, 4, 1)) AS is_private",
        "present",
        "filled",
        "present / headers AS coverage",
    )
