"""Test helpers for comparing results with DuckDB and inspecting query plans."""

from __future__ import annotations

import json
import math
import os
import re
import unicodedata
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_QUADRATURE = np.polynomial.legendre.leggauss(12)


def collect_rows(df) -> list[dict]:
    """Return the rows of a DataFrame or Arrow table as dicts."""
    return (df if isinstance(df, pa.Table) else df.toArrow()).to_pylist()


def compute_concurrently(func, names) -> dict:
    """Map each name to a completed future of ``func(name)``. Small queries leave most cores idle, so use threads."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def read_dataset_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.7g}"))
    return (
        (0, 0)
        if value is None
        else (1, value.timestamp() if isinstance(value, datetime) else value)
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and _values_equal(list(a.values()), list(b.values()))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    return a == b


def assert_rows(df, expected: list) -> None:
    """Assert that the DataFrame contains exactly the expected rows (dicts or tuples), ignoring order."""
    actual = collect_rows(df)
    if expected and not isinstance(expected[0], dict):
        actual = [tuple(row.values()) for row in actual]
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"\ngot    {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.column_names == expected.column_names
    assert_rows(result, expected.to_pylist())


def largest_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


# Disable automatic broadcast joins so that every operator follows the code path it uses for large inputs.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def write_files(directory, files: dict, seconds: int | None = None) -> str:
    """Write files under ``directory``, setting their access and modification times to ``seconds`` if given."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        if seconds is not None:
            os.utime(path, (seconds, seconds))
    return str(directory)


def list_scratch_files(spark) -> set[Path]:
    """Return the files in the session's checkpoint directory, excluding the library's own code."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return {
        Path(root, name)
        for root, _, names in os.walk(checkpoint_dir)
        for name in names
        if "carespark-" not in name
    }


def make_files_df(spark, files: dict):
    return spark.createDataFrame(list(files.items()), "path string, content binary")


def make_timestamp(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_bundle(*resources) -> str:
    return json.dumps(
        {
            "resourceType": "Bundle",
            "entry": [{"resource": resource} for resource in resources],
        }
    )


def make_resource(kind: str, resource_id: str | None, **fields) -> dict:
    return {
        "resourceType": kind,
        **({} if resource_id is None else {"id": resource_id}),
        **fields,
    }


def reference_clean_text(text: str | None) -> str:
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", text or "")
        if not unicodedata.category(c).startswith("M")
    )
    return re.sub(r"[^A-Za-z0-9_,.-]+", " ", unaccented).strip()


def is_valid(latitude, longitude) -> bool:
    return (
        latitude is not None
        and longitude is not None
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def geodesic_km(start: tuple, end: tuple) -> float:
    """Compute the WGS-84 distance by solving for the longitude on the auxiliary sphere and integrating numerically."""
    flattening, radius = 1 / 298.257223563, 6378.137
    e2 = flattening * (2 - flattening)
    reduced_lat1, reduced_lat2 = (
        math.atan((1 - flattening) * math.tan(math.radians(p[0]))) for p in (start, end)
    )
    delta_lon = aux_lon = math.radians(end[1] - start[1])
    nodes, weights = _QUADRATURE
    for _ in range(12):
        a = np.array([math.cos(reduced_lat1), 0, math.sin(reduced_lat1)])
        b = np.array(
            [
                math.cos(reduced_lat2) * math.cos(aux_lon),
                math.cos(reduced_lat2) * math.sin(aux_lon),
                math.sin(reduced_lat2),
            ]
        )
        arc = 2 * math.asin(np.linalg.norm(a - b) / 2)
        if arc == 0:
            return 0.0
        arc_offsets = (nodes + 1) / 2 * arc
        sin_lat = (
            np.sin(arc - arc_offsets) * a[2] + np.sin(arc_offsets) * b[2]
        ) / math.sin(arc)
        integrand = np.sqrt(1 - e2 * (1 - sin_lat**2))
        aux_lon = delta_lon + e2 * a[0] * b[1] / math.sin(arc) * arc / 2 * float(
            weights @ (1 / (1 + integrand))
        )
    return radius * arc / 2 * float(weights @ integrand)
