"""Reference implementations of the clinical reports in DuckDB SQL, used to compute expected results in tests."""

ENTRIES_CTE = r"""
valid_bundles AS (
    SELECT path, modification_time, json_extract(content, '$.entry[*]') AS items FROM bundle_files
    WHERE CASE WHEN json_valid(content) THEN content->>'resourceType' END = 'Bundle'
),
entries AS (
    SELECT path, modification_time, (n - 1)::INT AS entry_index, e->'resource' AS r,
           e->>'$.resource.resourceType' AS kind, e->>'$.resource.id' AS id
    FROM (SELECT path, modification_time, unnest(items) AS e, generate_subscripts(items, 1) AS n FROM valid_bundles)
),
current AS (
    SELECT * FROM entries WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY modification_time DESC, path DESC, entry_index DESC) = 1
),
pairs AS (
    SELECT p.path AS bundle_path, p.id AS patient_id, p.r->>'birthDate' AS birth_date, e.kind, e.id, e.r
    FROM entries p JOIN entries e USING (path) WHERE p.kind = 'Patient'
)"""

AMOUNT_EXPR = """CASE WHEN json_type(r, '$.total.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    THEN try_cast(r->>'$.total.value' AS DECIMAL(18, 2)) END"""
INSURER_EXPR = "coalesce(r->>'$.insurance[0].coverage.reference', r->>'$.insurance[0].coverage.display')"


def target(field: str) -> str:
    return f"nullif(regexp_extract(r->>'$.{field}.reference', '[^/:|]*$'), '')"


def _transform_json_array(value: str, path: str, expression: str, item: str) -> str:
    transform_expr = f"list_transform(json_extract({value}, '{path}[*]'), lambda {item}: {expression})"
    return f"CASE WHEN json_type({value}, '{path}') = 'ARRAY' THEN {transform_expr} END"


def _procedure_codings(field: str) -> str:
    return _transform_json_array(
        "r",
        "$.item",
        _transform_json_array(
            "i", "$.productOrService.coding", f"(c->>'{field}')", "c"
        ),
        "i",
    )


def _exists_flag_query(kind: str) -> str:
    return f"""WITH {ENTRIES_CTE}
SELECT s.path AS staging_bundle, t.path AS stored_bundle, s.id AS {kind.lower()}_id,
       if(t.id IS NULL, 'N', 'Y') AS record_exists_flag
FROM (FROM entries WHERE kind = '{kind}' AND path LIKE 'incoming/%') s
LEFT JOIN (FROM entries WHERE kind = '{kind}' AND path NOT LIKE 'incoming/%') t ON s.id = t.id"""


FHIR_CONDITIONS = f"""WITH {ENTRIES_CTE}
SELECT bundle_path, patient_id, birth_date, r->>'$.clinicalStatus.coding[0].code' AS clinical_status,
       r->>'$.code.coding[0].code' AS condition_code, r->>'$.code.coding[0].system' AS condition_type_code,
       r->>'$.code.text' AS condition_description, r->>'recordedDate' AS condition_date
FROM pairs WHERE kind = 'Condition'"""

PATIENT_CONDITION_JOIN = FHIR_CONDITIONS

FHIR_CLAIMS = f"""WITH {ENTRIES_CTE}
SELECT bundle_path, patient_id, coalesce(r->>'$.patient.reference', r->>'$.patient.display') AS claim_patient_id,
       id AS claim_id, birth_date, r->>'$.type.coding[0].code' AS claim_type_cd, {INSURER_EXPR} AS insurer,
       {AMOUNT_EXPR} AS claim_billed_amount, {_procedure_codings("display")} AS prcdr_description,
       {_procedure_codings("code")} AS prcdr_cd, {_procedure_codings("system")} AS prcdr_coding_system
FROM pairs WHERE kind = 'Claim'"""

PATIENT_CLAIM_JOIN = f"""
SELECT bundle_path, patient_id, birth_date, claim_patient_id, claim_id, claim_type_cd, insurer,
       claim_billed_amount, prcdr_description AS procedure_description, prcdr_cd AS procedure_code,
       prcdr_coding_system AS procedure_coding_system
FROM ({FHIR_CLAIMS})"""

FHIR_MEDICATIONS = f"""WITH {ENTRIES_CTE}
SELECT bundle_path, patient_id, r->>'status' AS status, r->>'intent' AS intent, r->>'authoredOn' AS authored_on,
       r->>'$.medicationCodeableConcept.text' AS rx_text,
       r->>'$.medicationCodeableConcept.coding[0].code' AS rx_code,
       r->>'$.medicationCodeableConcept.coding[0].system' AS code_type
FROM pairs WHERE kind = 'MedicationRequest'"""

PATIENT_MEDICATION_JOIN = f"""WITH {ENTRIES_CTE}
SELECT bundle_path, patient_id, birth_date, r->>'intent' AS intent, r->>'status' AS status,
       r->>'authoredOn' AS date_requested,
       coalesce(r->>'$.requester.reference', r->>'$.requester.display') AS rx_requester,
       r->>'$.medicationCodeableConcept.coding[0].code' AS rx_code,
       r->>'$.medicationCodeableConcept.coding[0].system' AS rx_code_type,
       r->>'$.medicationCodeableConcept.coding[0].display' AS rx_description
FROM pairs WHERE kind = 'MedicationRequest'"""

FHIR_PRACTITIONERS = f"""WITH {ENTRIES_CTE}
SELECT path AS bundle_path, id AS provider_id, (r->>'active')::BOOLEAN AS active, r->>'gender' AS gender,
       r->>'$.telecom[0].system' AS primary_contact_method, r->>'$.telecom[0].value' AS primary_contact_value,
       r->>'$.telecom[0].use' AS primary_use
FROM entries WHERE kind = 'Practitioner'"""

FHIR_CUSTOM_SCHEMA = f"""WITH {ENTRIES_CTE}
SELECT path AS bundle_path, entry_index, kind AS resource_type, id AS resource_id, concept->>'text' AS concept_text,
       {_transform_json_array("concept", "$.coding", "(c->>'code')", "c")} AS codes,
       (measured->>'value')::DOUBLE AS quantity, measured->>'unit' AS unit
FROM (
    SELECT *, r->'code' AS concept, r->'valueQuantity' AS measured FROM entries WHERE kind = 'Observation'
    UNION ALL SELECT *, r->'medicationCodeableConcept', NULL FROM entries WHERE kind = 'MedicationRequest'
)"""

PATIENT_PREFIX_FILTER = f"""WITH {ENTRIES_CTE}
SELECT bundle_path, patient_id, kind AS resource_type, id AS resource_id,
       r->>('$.' || concept || '.coding[0].code') AS code, r->>dated AS recorded
FROM pairs JOIN (VALUES
    ('Condition', 'code', 'recordedDate'),
    ('Claim', 'type', 'created'),
    ('MedicationRequest', 'medicationCodeableConcept', 'authoredOn')
) fields(kind, concept, dated) USING (kind)
WHERE patient_id LIKE 'ef%' OR patient_id LIKE '1a%'"""

PRACTITIONER_CLAIM_JOIN = f"""WITH {ENTRIES_CTE}
SELECT p.*, id AS claim_id, r->>'$.type.coding[0].code' AS claim_type_cd, {INSURER_EXPR} AS insurance,
       {AMOUNT_EXPR} AS claim_billed_amount
FROM ({FHIR_PRACTITIONERS}) p JOIN entries ON kind = 'Claim' AND provider_id = {target("provider")}"""

PATIENT_EXISTS_FLAG = _exists_flag_query("Patient")

CLAIM_EXISTS_FLAG = _exists_flag_query("Claim")

FHIR_INCREMENTAL_MERGE = f"""WITH {ENTRIES_CTE}
SELECT kind AS resource_type, id AS resource_id, path AS bundle_path, modification_time, entry_index,
       r->>'status' AS status,
       CASE WHEN path NOT LIKE 'incoming/%' THEN 'kept'
            WHEN EXISTS (FROM entries e WHERE e.kind = c.kind AND e.id = c.id AND e.path NOT LIKE 'incoming/%')
            THEN 'updated' ELSE 'inserted' END AS change
FROM current c WHERE kind IN ('Patient', 'Condition', 'Claim', 'MedicationRequest', 'Practitioner')"""

CLAIMS_BY_TYPE = f"""WITH {ENTRIES_CTE}
SELECT r->>'$.type.coding[0].code' AS claim_type_cd, count(*) AS claims, sum({AMOUNT_EXPR})::DECIMAL(28, 2) AS billed
FROM entries WHERE kind = 'Claim' GROUP BY 1"""

PROVIDER_BILLING = f"""WITH {ENTRIES_CTE},
totals AS (
    SELECT {target("provider")} AS provider_id, count(*) AS claims, count(DISTINCT {target("patient")}) AS patients,
           coalesce(sum({AMOUNT_EXPR}), 0)::DECIMAL(28, 2) AS billed, max({AMOUNT_EXPR}) AS largest_claim
    FROM current WHERE kind = 'Claim' AND (r->>'status') IS DISTINCT FROM 'cancelled' GROUP BY 1
)
SELECT provider_id, id IS NOT NULL AS listed, (r->>'active')::BOOLEAN AS active, claims, patients, billed,
       largest_claim, rank() OVER (ORDER BY billed DESC) AS billing_rank
FROM totals LEFT JOIN current ON kind = 'Practitioner' AND id = provider_id WHERE provider_id IS NOT NULL"""

PATIENT_OVERVIEW = f"""WITH {ENTRIES_CTE},
owned AS (SELECT *, if(kind = 'Claim', {target("patient")}, {target("subject")}) AS owner FROM current),
patients AS (
    SELECT id AS patient_id, r->>'gender' AS gender, r->>'birthDate' AS birth_date FROM current WHERE kind = 'Patient'
)
SELECT patient_id, gender, birth_date,
       count(*) FILTER (kind = 'Condition') AS conditions,
       count(*) FILTER (kind = 'Condition' AND (r->>'$.clinicalStatus.coding[0].code') = 'active') AS active_conditions,
       count(*) FILTER (kind = 'Claim') AS claims,
       coalesce(sum({AMOUNT_EXPR}) FILTER (kind = 'Claim'), 0)::DECIMAL(28, 2) AS billed,
       count(*) FILTER (kind = 'MedicationRequest') AS medication_requests,
       count(DISTINCT r->>'$.medicationCodeableConcept.coding[0].code')
           FILTER (kind = 'MedicationRequest' AND (r->>'status') = 'active') AS active_medicines
FROM patients LEFT JOIN owned ON owner = patient_id GROUP BY 1, 2, 3"""

CONDITION_PREVALENCE = f"""WITH {ENTRIES_CTE},
patients AS (
    SELECT id, r->>'gender' AS gender,
           try_cast(regexp_extract(r->>'birthDate', '^[0-9]{{4}}') AS INT) // 10 * 10 AS birth_decade
    FROM current WHERE kind = 'Patient'
),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY gender, birth_decade) AS population FROM patients),
diagnoses AS (
    SELECT DISTINCT {target("subject")} AS id, r->>'$.code.coding[0].code' AS condition_code
    FROM current WHERE kind = 'Condition'
)
SELECT condition_code, gender, birth_decade, count(*) AS patients, population, count(*) / population AS prevalence
FROM cohorts JOIN diagnoses USING (id) WHERE condition_code IS NOT NULL GROUP BY 1, 2, 3, 5"""

PATIENT_IDENTITY_GROUPS = f"""WITH RECURSIVE {ENTRIES_CTE},
carried AS (
    SELECT DISTINCT id, i->>'system' AS system, i->>'value' AS value
    FROM entries, unnest(json_extract(r, '$.identifier[*]')) items(i)
    WHERE kind = 'Patient' AND id IS NOT NULL AND (i->>'system') != '' AND (i->>'value') != ''
),
reach(patient_id, other) AS (
    SELECT id, id FROM entries WHERE kind = 'Patient' AND id IS NOT NULL
    UNION SELECT patient_id, b.id FROM reach JOIN carried a ON a.id = other JOIN carried b USING (system, value)
)
SELECT patient_id, min(other) AS person_id, count(*) AS records FROM reach GROUP BY 1"""

PATIENT_IMAGING_LINK = f"""WITH {ENTRIES_CTE},
numbers AS (
    SELECT id, i->>'value' AS number FROM current, unnest(json_extract(r, '$.identifier[*]')) items(i)
    WHERE kind = 'Patient' AND (i->>'system') = 'urn:example:mrn'
),
images AS (
    SELECT path AS file, nullif(h->>'$.00100020.Value[0]', '') AS number,
           nullif(h->>'$.0020000D.Value[0]', '') AS study, nullif(h->>'$.0020000E.Value[0]', '') AS series,
           nullif(h->>'$.00080060.Value[0]', '') AS modality, nullif(h->>'$.00080020.Value[0]', '') AS study_date
    FROM (SELECT path, try_cast(meta AS JSON) AS h FROM catalog_entries)
)
SELECT id AS patient_id, count(DISTINCT file) AS files, count(DISTINCT study) AS studies,
       count(DISTINCT series) AS series, list_sort(list_distinct(list(modality))) AS modalities,
       max(study_date) AS last_study_date
FROM current LEFT JOIN numbers USING (id) LEFT JOIN images USING (number) WHERE kind = 'Patient' GROUP BY 1"""

FHIR_REFERENCE_AUDIT = f"""WITH {ENTRIES_CTE},
links AS (
    SELECT path, kind || '.' || name AS field, wanted,
           nullif(regexp_extract(r->>('$.' || name || '.reference'), '[^/:|]*$'), '') AS target
    FROM entries JOIN (VALUES
        ('Condition', 'subject', 'Patient'), ('Claim', 'patient', 'Patient'),
        ('MedicationRequest', 'subject', 'Patient'),
        ('Claim', 'provider', 'Practitioner'), ('MedicationRequest', 'requester', 'Practitioner')
    ) fields(kind, name, wanted) USING (kind)
),
outcomes AS (
    SELECT *, CASE WHEN target IS NULL THEN 1
                   WHEN EXISTS (FROM entries e WHERE kind = wanted AND id = target AND e.path = l.path) THEN 2
                   WHEN EXISTS (FROM entries WHERE kind = wanted AND id = target) THEN 3 ELSE 4 END AS outcome
    FROM links l
)
SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, field, count(*) AS checked,
       count(*) FILTER (outcome = 1) AS missing, count(*) FILTER (outcome = 2) AS same_bundle,
       count(*) FILTER (outcome = 3) AS other_bundle, count(*) FILTER (outcome = 4) AS dangling
FROM outcomes GROUP BY 1, 2"""
