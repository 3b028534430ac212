"""Reference DuckDB SQL for the pharmacy reports, used to compute expected results in tests."""

from carespark.plans.clinical.sql import ENTRIES_CTE, target


def clean_text_sql(text: str) -> str:
    return f"trim(regexp_replace(strip_accents(coalesce({text}, '')), '[^A-Za-z0-9_,.-]+', ' ', 'g'))"


JOIN_KEY_CTES = f"""
stores AS (SELECT *, {clean_text_sql("cidade")} AS city_key FROM drugstores),
lines AS (SELECT *, lower({clean_text_sql("medicamento")}) AS medicine_key FROM drug_stock JOIN stores USING (id_drogaria)),
searches AS (
    SELECT DISTINCT *, {clean_text_sql("city")} AS city_key, lower({clean_text_sql("medicine")}) AS medicine_key
    FROM medicine_requests
),
listed AS (
    SELECT city_key, medicine_key, count(DISTINCT id_drogaria) FILTER (qde_estoque > 0) AS stocking,
           (sum(qde_estoque) FILTER (qde_estoque > 0))::BIGINT AS stocked
    FROM lines WHERE city_key != '' AND medicine_key != '' GROUP BY 1, 2
)"""

STOCK_LOOKUP = """
SELECT id_drogaria AS filial, cidade, medicamento AS remedio, qde_estoque AS estoque, latidute AS latitude,
       longitude, logradouro AS endereco
FROM drug_stock JOIN drugstores USING (id_drogaria)
WHERE cidade = 'São Tavirém' AND lower(medicamento) = 'talvorina 500mg cápsulas' AND qde_estoque > 0"""

STOCK_GRID = """
SELECT drogaria AS farmacia, id_drogaria AS filial, concat_ws(', ', logradouro, bairro, cidade, uf) AS endereco, cidade,
       uf AS estado, latidute AS latitude, longitude, medicamento AS remedio,
       coalesce(sum(qde_estoque), 0)::BIGINT AS estoque
FROM (SELECT *, unnest((SELECT list_distinct(list(medicamento)) FROM drug_stock)) AS medicamento FROM drugstores)
LEFT JOIN drug_stock USING (id_drogaria, medicamento) GROUP BY ALL"""

STOCK_CITIES = f"""WITH {JOIN_KEY_CTES}
SELECT cidade, city_key, count(DISTINCT id_drogaria) AS branches FROM lines WHERE cidade IS NOT NULL GROUP BY 1, 2"""

CITY_MEDICINES = f"""WITH {JOIN_KEY_CTES}
SELECT cidade, remedio, (row_number() OVER (PARTITION BY cidade ORDER BY remedio))::INT AS position
FROM (SELECT DISTINCT cidade, lower(medicamento) AS remedio FROM lines)
WHERE cidade IS NOT NULL AND remedio IS NOT NULL"""

CITY_MATCH = f"""WITH {JOIN_KEY_CTES}
SELECT request_id, city_key,
       (SELECT min(cidade) FROM stores WHERE stores.city_key = s.city_key AND s.city_key != '') AS stored_city,
       EXISTS (FROM stores WHERE stores.city_key = s.city_key AND s.city_key != '') AS matched
FROM searches s"""

UNMET_DEMAND = f"""WITH {JOIN_KEY_CTES}
SELECT city_key, medicine_key, asked AS searches, coalesce(stocking, 0) AS branches, coalesce(stocked, 0) AS units,
       CASE WHEN '' IN (city_key, medicine_key) THEN 'incomplete'
            WHEN city_key NOT IN (SELECT city_key FROM stores) THEN 'unknown_city'
            WHEN stocking IS NULL THEN 'not_listed' WHEN stocking = 0 THEN 'out_of_stock'
            ELSE 'available' END AS outcome
FROM (SELECT city_key, medicine_key, count(*) AS asked FROM searches GROUP BY 1, 2)
LEFT JOIN listed USING (city_key, medicine_key)"""

MEDICINE_FUZZY_MATCH = f"""WITH {JOIN_KEY_CTES},
known AS (SELECT DISTINCT lower({clean_text_sql("medicamento")}) AS suggestion FROM drug_stock)
SELECT asked, searches, suggestion, levenshtein(asked, suggestion)::INT AS edits
FROM (SELECT medicine_key AS asked, count(*) AS searches FROM searches WHERE medicine_key != '' GROUP BY 1)
LEFT JOIN known ON suggestion != '' AND levenshtein(asked, suggestion) <= 2
QUALIFY row_number() OVER (PARTITION BY asked ORDER BY edits, suggestion) = 1"""

PRESCRIPTION_AVAILABILITY = f"""WITH {JOIN_KEY_CTES}, {ENTRIES_CTE},
prescriptions AS (
    SELECT id AS prescription_id, {target("subject")} AS patient_id, r->>'$.medicationCodeableConcept.text' AS medicine
    FROM current WHERE kind = 'MedicationRequest' AND (r->>'status') = 'active'
),
homes AS (SELECT id AS patient_id, r->>'$.address[0].city' AS city FROM current WHERE kind = 'Patient')
SELECT prescription_id, patient_id, city, medicine, coalesce(stocking, 0) AS branches, coalesce(stocked, 0) AS units
FROM prescriptions LEFT JOIN homes USING (patient_id)
LEFT JOIN listed ON city_key = {clean_text_sql("city")} AND medicine_key = lower({clean_text_sql("medicine")})"""
