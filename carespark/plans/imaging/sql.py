"""Reference DuckDB SQL for the catalog reports, used to compute expected results in tests."""


def tag(number: str, below: str = "") -> str:
    return f"nullif(h->>'$.{number}.Value[0]{below}', '')"


def pieces(path: str, separators: str = "_./:@") -> str:
    return rf"string_split(regexp_replace({path}, '([A-Za-z0-9])[{separators}]', '\1,', 'g'), ',')"


EXTENSION_EXPR = r"regexp_extract(path, '\.(\w+)$', 1)"
PATIENT_NAME_EXPR = tag("00100010", ".Alphabetic")
HEADER_CTES = """
headers AS (SELECT *, try_cast(meta AS JSON) AS h FROM catalog_entries),
latest AS (
    FROM headers
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC, meta DESC NULLS LAST) = 1
)"""

PATH_TAGS = f"""
SELECT path, regexp_replace(path, '^vault/', '') AS relative_path, {EXTENSION_EXPR} AS extension,
       {pieces("relative_path", "_./:")} AS tags, {pieces("relative_path")}[-5:] AS path_tags
FROM (SELECT DISTINCT path FROM catalog_entries)"""

DICOM_ATTRIBUTES = f"""WITH {HEADER_CTES}
SELECT path, {PATIENT_NAME_EXPR} AS patient_name, {tag("00082218", ".00080104.Value[0]")} AS anatomic_region,
       {tag("0008103E")} AS series_description, {tag("00081030")} AS study_description,
       {tag("00540220", ".00080104.Value[0]")} AS projection
FROM headers"""

DICOM_TIMESTAMP = rf"""WITH {HEADER_CTES},
stated AS (
    SELECT path, modification_time, {tag("00080023")} || ' ' || {tag("00080033")} AS text,
           CASE WHEN regexp_full_match(text, '\d{{8}} ([01]\d|2[0-3])[0-5]\d[0-5]\d(\.\d{{1,6}})?') AND text >= '0001'
                THEN try_strptime(left(text, 15), '%Y%m%d %H%M%S')
                     + to_microseconds(rpad(text[17:], 6, '0')::BIGINT) END AS moment
    FROM headers
)
SELECT path, coalesce(make_timestamptz(epoch_us(moment)), modification_time) AS content_time,
       moment IS NOT NULL AS from_header
FROM stated"""

CATALOG_TAG_FILTER = f"""WITH {HEADER_CTES},
tagged AS (SELECT *, {PATIENT_NAME_EXPR} AS patient_name, {pieces("path")}[-5:] AS tags FROM headers)
SELECT search_mode,
       row_number() OVER (PARTITION BY search_mode ORDER BY patient_name NULLS FIRST, path, meta NULLS FIRST)
           AS position,
       patient_name, h->>'hash' AS hash, (h->>'img_min')::DOUBLE AS img_min, (h->>'img_max')::DOUBLE AS img_max,
       path, meta
FROM (
    SELECT 'exact' AS search_mode, * FROM tagged WHERE list_contains(tags, 'patient5397')
    UNION ALL SELECT 'contains', * FROM tagged WHERE contains(array_to_string(tags, ','), 'IMG')
)"""

CATALOG_PIXEL_FILTER = f"""WITH {HEADER_CTES}
SELECT (row_number() OVER (ORDER BY path, modification_time, img_max))::INT AS position, path, modification_time,
       img_max
FROM (SELECT *, (h->>'img_max')::DOUBLE AS img_max FROM headers)
WHERE lower(path) LIKE '%.dcm' AND img_max < 1000 ORDER BY position LIMIT 1000"""

TAG_FACETS = f"""
SELECT tag, (row_number() OVER (ORDER BY count(*) DESC, tag))::INT AS position, count(*) AS occurrences,
       100 * count(*) / (SELECT count(*) FROM catalog_entries) AS percent
FROM (SELECT unnest({pieces("path")}[-5:]) AS tag FROM catalog_entries) GROUP BY tag ORDER BY position LIMIT 14"""

AXIAL_SERIES = f"""WITH {HEADER_CTES}
SELECT {tag("0020000E")} AS series_uid, count(DISTINCT path) AS axial_files
FROM headers WHERE contains(h->>'$.00080008.Value', 'AXIAL') AND series_uid IS NOT NULL GROUP BY 1"""

CATALOG_SUMMARY = f"""WITH {HEADER_CTES}
SELECT count(DISTINCT {PATIENT_NAME_EXPR}) AS patient_count, count(*) AS num_dicoms,
       sum(length) / 1073741824 AS total_size_in_gb, avg(length) AS avg_size_in_bytes,
       format('{{:,}}', patient_count) AS patient_count_text, format('{{:,}}', num_dicoms) AS num_dicoms_text,
       format('{{:,.1f}}', round_even(total_size_in_gb, 1)) AS total_size_in_gb_text,
       format('{{:,}}', round_even(avg_size_in_bytes, 0)::BIGINT) AS avg_size_in_bytes_text
FROM headers WHERE path LIKE '%.dcm'"""

SERIES_INVENTORY = f"""WITH {HEADER_CTES}
SELECT {tag("0020000D")} AS study_uid, {tag("0020000E")} AS series_uid, min({tag("00100020")}) AS patient_id,
       min({tag("00080060")}) AS modality, count(*) AS files, sum(length)::BIGINT AS total_bytes,
       count(DISTINCT {tag("00080018")}) AS instances, min(number) AS first_number, max(number) AS last_number,
       coalesce(last_number - first_number + 1 - count(DISTINCT number), 0) AS missing_numbers,
       coalesce(first_number = 1 AND missing_numbers = 0 AND count(DISTINCT number) = instances, false) AS complete
FROM (SELECT *, {tag("00200013")}::INT AS number FROM latest) WHERE series_uid IS NOT NULL GROUP BY 1, 2"""

STUDY_LIST = f"""WITH {HEADER_CTES}
SELECT {tag("0020000D")} AS study_uid, min({tag("00100020")}) AS patient_id, min({PATIENT_NAME_EXPR}) AS patient_name,
       min({tag("00080020")}) AS study_date, min({tag("00080050")}) AS accession_number,
       min({tag("00081030")}) AS description, list_sort(list_distinct(list({tag("00080060")}))) AS modalities,
       count(DISTINCT {tag("0020000E")}) AS series, count(*) AS files, sum(length)::BIGINT AS total_bytes
FROM latest WHERE study_uid IS NOT NULL GROUP BY 1"""

DUPLICATE_COPIES = f"""WITH {HEADER_CTES}
SELECT path, hash, length, first_value(path) OVER (PARTITION BY hash ORDER BY modification_time, path) AS keep_path,
       count(*) OVER (PARTITION BY hash) AS copies
FROM (SELECT *, h->>'hash' AS hash FROM latest) WHERE hash IS NOT NULL QUALIFY path != keep_path"""

DUPLICATE_IMAGES = f"""
SELECT hash, copies, keep_path, list(path ORDER BY path) AS extra_paths, sum(length)::BIGINT AS wasted_bytes
FROM ({DUPLICATE_COPIES}) GROUP BY 1, 2, 3"""

DICOM_TAG_PROFILE = f"""WITH {HEADER_CTES},
objects AS (
    SELECT h, {tag("00080060")} AS modality, count(*) OVER (PARTITION BY modality) AS total
    FROM headers WHERE json_type(h) = 'OBJECT'
)
SELECT modality, e.key AS tag, min(e.value->>'vr') AS vr, ('0x' || left(e.key, 4))::INT & 1 = 1 AS is_private,
       count(*) AS present, count(*) FILTER (json_array_length(e.value, '$.Value') > 0) AS filled,
       count(*) / min(total) AS coverage
FROM (SELECT modality, total, unnest(map_entries(h::MAP(VARCHAR, JSON))) AS e FROM objects)
WHERE regexp_full_match(e.key, '[0-9A-Fa-f]{{8}}') GROUP BY modality, e.key"""

BURNED_IN_TEXT_FINDINGS = f"""WITH {HEADER_CTES},
best AS (
    FROM pii_findings
    QUALIFY row_number() OVER (
        PARTITION BY path, box_left, box_top, box_width, box_height
        ORDER BY score DESC NULLS LAST, entity_type, is_pii DESC NULLS LAST
    ) = 1
),
words AS (
    SELECT path, {tag("00100020")} AS word FROM headers
    UNION SELECT path, unnest(string_split({PATIENT_NAME_EXPR}, '^')) FROM headers
)
SELECT t.*,
       EXISTS (FROM words w WHERE w.path = t.path AND word != '' AND lower(word) = lower(trim(label, ' '))) AS is_pii,
       entity_type AS analyzer_entity_type, score AS analyzer_score, coalesce(best.is_pii, false) AS analyzer_is_pii
FROM ocr_tokens t LEFT JOIN best USING (path, box_left, box_top, box_width, box_height)"""
