import random
import unicodedata

import pytest
from pyspark.sql import functions as F
from carespark.operators.similarity import find_closest_matches
from carespark.plans.pharmacy import jobs
from carespark.sources import datasets, pharmacy_csv
from tests.support import (
    assert_rows,
    reference_clean_text,
    read_dataset_rows,
    is_valid,
    write_files,
    collect_rows,
)


def iter_searches_with_offers(data_dir):
    stores = {
        store["id_drogaria"]: store
        for store in read_dataset_rows(data_dir, "drugstores")
    }
    offers = {}
    for stock_row in read_dataset_rows(data_dir, "drug_stock"):
        if (
            stock_row["id_drogaria"] in stores
            and (stock_row["qde_estoque"] or 0) > 0
            and reference_clean_text(stock_row["medicamento"])
        ):
            offers.setdefault(
                reference_clean_text(stock_row["medicamento"]).lower(), []
            ).append({**stores[stock_row["id_drogaria"]], **stock_row})
    for search in {
        row["request_id"]: row
        for row in read_dataset_rows(data_dir, "medicine_requests")
    }.values():
        yield search, (search["latitude"], search["longitude"]), offers.get(
            reference_clean_text(search["medicine"]).lower(), []
        )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_match_equals_brute_force_levenshtein_join(spark, max_edits):
    rng = random.Random(5)
    vocabulary = {
        "".join(rng.choices("ab é", k=length)) for length in [*range(1, 30)] * 3 + [400]
    }

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "x"])
                + text[position + rng.randrange(2) :]
            )
        return text

    queries_df = spark.createDataFrame(
        [(t,) for t in {add_typos(text) for text in sorted(vocabulary) * 30}],
        "asked string",
    )
    vocabulary = spark.createDataFrame([(text,) for text in vocabulary], "known string")
    matches_df = queries_df.join(
        vocabulary, F.levenshtein("asked", "known") <= max_edits
    )
    expected_df = matches_df.groupBy("asked").agg(
        F.min(F.struct(F.levenshtein("asked", "known").alias("edits"), "known")).alias(
            "b"
        )
    )
    assert_rows(
        find_closest_matches(queries_df, vocabulary, max_edits),
        collect_rows(expected_df.select("asked", "b.known", "b.edits")),
    )


def test_csv_export_round_trip_preserves_values(spark, tmp_path):
    streets = [
        " spaced ",
        'say "hi", twice',
        "two\nlines",
        "two\r\nlines",
        "back\\slash\\",
        "",
        None,
        "#1 Avenida São João",
        "null",
        '"',
    ]
    stores = [
        (
            i,
            "Chain",
            street,
            None,
            "Town",
            "ZZ",
            "00123-000",
            -1e-05,
            None,
            "24:00:00",
            "",
            None,
        )
        for i, street in enumerate(streets)
    ]
    pharmacy_csv.write_export(
        spark.createDataFrame(stores, datasets.SCHEMAS["drugstores"]).coalesce(1),
        tmp_path / "stores",
    )
    assert_rows(pharmacy_csv.read_stores(spark, tmp_path / "stores"), stores)


def test_publish_stock_table_is_idempotent(spark, tmp_path, namespace):
    stores_csv = (
        "id_drogaria,drogaria,logradouro,bairro,cidade,uf,cep,latidute,longitude,"
    )
    stores_csv += "horario_fechamento,dias_semana,link_waze\r\n"
    stores_csv += (
        '001,A,"Rua 1, 2",,Vila,ZZ,001,1.5,2.5,24:00:00,,\r\n002,B,,,,,,,,,,\r\n'
    )
    stock_csv = "id_drogaria,sku,medicamento,tipo,qde_estoque\n1,1,X,,5\n1,1,X,,5\n1,1,X,,-2\n1,2,x,,\n9,3,Y,,4\n1,4,,,7\n"
    write_files(tmp_path, {"stores.csv": stores_csv, "stock.csv": stock_csv})
    store_a = ("A", 1, "Rua 1, 2, Vila, ZZ", "Vila", "ZZ", 1.5, 2.5)
    store_b = ("B", 2, "", None, None, None, None)
    for _ in range(2):
        assert_rows(
            jobs.publish_stock_table(
                spark,
                f"{tmp_path}/stores.csv",
                f"{tmp_path}/stock.csv",
                f"{namespace}.stock",
            ),
            [
                (*store_a, "X", 8),
                (*store_a, "x", 0),
                (*store_a, "Y", 0),
                *[(*store_b, name, 0) for name in "XxY"],
            ],
        )
