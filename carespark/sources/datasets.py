"""Parquet input datasets for the named reports, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carespark.operators.sizing import MIN_REPARTITION_BYTES, spread

_BOX_SCHEMA = "box_left int, box_top int, box_width int, box_height int"

SCHEMAS = {
    "catalog_entries": "path string, modification_time timestamp, length bigint, original_path string, meta string",
    "image_files": "path string, modification_time timestamp, length bigint, content binary",
    "segmentation_log": "series_uid string, result string, error string",
    "ocr_tokens": f"path string, label string, conf double, {_BOX_SCHEMA}",
    "pii_findings": f"path string, entity_type string, score double, is_pii boolean, {_BOX_SCHEMA}",
    "report_requests": "image_id bigint, image binary, system_text string, prompt string",
    "bundle_files": "path string, modification_time timestamp, content string",
    # Column names match the upstream store and stock exports, including the misspelled "latidute".
    "drugstores": (
        "id_drogaria bigint, drogaria string, logradouro string, bairro string, cidade string, uf string, "
        "cep string, latidute double, longitude double, horario_fechamento string, dias_semana string, "
        "link_waze string"
    ),
    "drug_stock": "id_drogaria bigint, sku bigint, medicamento string, tipo string, qde_estoque int",
    "medicine_requests": (
        "request_id bigint, requested_at timestamp, city string, medicine string, "
        "latitude double, longitude double"
    ),
    "dna_sequences": "sequence_id bigint, prompt string, sequence string, sampled_probs array<double>",
    "fold_responses": "structure_id string, sequence_id bigint, pdbs array<string>",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with high per-row cost, repartitioned across all task slots even if its files are small."""
    return spread(load(spark, data_dir, name), from_bytes=MIN_REPARTITION_BYTES)
