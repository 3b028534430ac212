"""Reference DuckDB SQL for the genomics reports, used to compute expected results in tests."""

from carespark.operators.genomics.translation import GENETIC_CODE

STRUCTURE_CTES = r"""
lines AS (
    SELECT structure_id, n::INT AS line_no, line, trim(line[1:6]) AS record
    FROM fold_responses, unnest(regexp_split_to_array(pdbs[1], '\r?\n')) WITH ORDINALITY AS items(line, n)
),
atoms AS (
    SELECT structure_id, line_no,
           coalesce(try_cast(last_value(if(record = 'MODEL', line[11:14], NULL) IGNORE NULLS)
               OVER (PARTITION BY structure_id ORDER BY line_no) AS INT), 1) AS model,
           record AS record_name, try_cast(line[7:11] AS INT) AS serial, trim(line[13:16]) AS atom_name,
           trim(line[17:17]) AS alt_loc, trim(line[18:20]) AS residue_name, trim(line[22:22]) AS chain_id,
           try_cast(line[23:26] AS INT) AS residue_number, trim(line[27:27]) AS insertion_code,
           try_cast(line[31:38] AS DOUBLE) AS x_coord, try_cast(line[39:46] AS DOUBLE) AS y_coord,
           try_cast(line[47:54] AS DOUBLE) AS z_coord, try_cast(line[55:60] AS DOUBLE) AS occupancy,
           try_cast(line[61:66] AS DOUBLE) AS b_factor, trim(line[77:78]) AS element_symbol
    FROM lines QUALIFY record IN ('ATOM', 'HETATM')
),
first_model AS (
    FROM atoms WHERE model = 1 QUALIFY bool_or(record_name = 'ATOM') OVER (PARTITION BY structure_id)
),
residues AS (FROM first_model WHERE atom_name = 'CA' AND alt_loc IN ('', 'A')),
nodes AS (
    SELECT structure_id, chain_id || ':' || residue_name || ':' || residue_number AS node_id,
           (row_number() OVER (PARTITION BY structure_id ORDER BY record_name, line_no) - 1)::INT AS node_index,
           chain_id, residue_name, residue_number, x_coord, y_coord, z_coord, b_factor
    FROM (
        FROM residues WHERE residue_number IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY structure_id, chain_id, residue_name, residue_number ORDER BY record_name, line_no
        ) = 1
    )
),
edges AS (
    SELECT structure_id, node_id AS src, lead(node_id) OVER chain AS dst, 'backbone_bond' AS kind FROM nodes
    WINDOW chain AS (PARTITION BY structure_id, chain_id ORDER BY node_index)
    QUALIFY abs(lead(residue_number) OVER chain - residue_number) = 1
)"""

BASE_CTES = """
extended AS (
    SELECT sequence_id, length(coalesce(prompt, ''))::INT AS prompt_length, concat(prompt, sequence) AS full_sequence,
           list_transform(range(length(full_sequence)),
               lambda i: if(i < prompt_length, NULL, sampled_probs[i - prompt_length + 1])) AS full_probs
    FROM dna_sequences
),
bases AS (
    SELECT sequence_id, (n - 1)::INT AS position, full_sequence[n] AS base, n <= prompt_length AS in_prompt, probability
    FROM (SELECT *, unnest(full_probs) AS probability, generate_subscripts(full_probs, 1) AS n FROM extended)
)"""

CONFIDENCE_CLASS_EXPR = "CASE WHEN probability IS NULL THEN 'unscored' WHEN probability >= 0.4 THEN 'confident' ELSE 'uncertain' END"

PDB_ATOMS = f"WITH {STRUCTURE_CTES} FROM atoms"

PDB_MODEL = f"WITH {STRUCTURE_CTES} FROM first_model"

PDB_RESIDUES = f"WITH {STRUCTURE_CTES} SELECT * REPLACE ('A' AS alt_loc) FROM residues"

RESIDUE_NODES = f"WITH {STRUCTURE_CTES} FROM nodes"

BACKBONE_EDGES = f"WITH {STRUCTURE_CTES} FROM edges"

PDB_HEADERS = f"""WITH {STRUCTURE_CTES},
described AS (
    SELECT structure_id, arg_min(line, line_no) FILTER (record = 'HEADER') AS header,
           string_agg(nullif(trim(line[11:80]), ''), ' ' ORDER BY line_no) FILTER (record = 'TITLE') AS title
    FROM lines GROUP BY 1
),
numbered AS (
    SELECT structure_id, list(DISTINCT model ORDER BY model) AS models FROM atoms WHERE record_name = 'ATOM' GROUP BY 1
)
SELECT structure_id, nullif(trim(header[11:50]), '') AS classification,
       nullif(trim(header[51:59]), '') AS deposition_date,
       nullif(trim(header[63:66]), '') AS identifier, title, coalesce(models, []) AS models
FROM fold_responses LEFT JOIN described USING (structure_id) LEFT JOIN numbered USING (structure_id)"""

BACKBONE_FRAGMENTS = f"""WITH {STRUCTURE_CTES},
starts AS (FROM nodes n ANTI JOIN edges e ON n.structure_id = e.structure_id AND node_id = dst)
SELECT n.structure_id, s.node_id AS first_node, arg_max(n.node_id, n.node_index) AS last_node, n.chain_id,
       count(*) AS residues
FROM nodes n ASOF JOIN starts s
    ON n.structure_id = s.structure_id AND n.chain_id = s.chain_id AND n.node_index >= s.node_index
GROUP BY 1, 2, 4"""

RESIDUE_CONTACTS = f"""WITH {STRUCTURE_CTES}
SELECT structure_id, a.node_id AS src, b.node_id AS dst,
       sqrt((a.x_coord - b.x_coord) ** 2 + (a.y_coord - b.y_coord) ** 2 + (a.z_coord - b.z_coord) ** 2) AS distance,
       if(a.chain_id = b.chain_id, abs(a.residue_number - b.residue_number), NULL) AS separation
FROM nodes a JOIN nodes b USING (structure_id) WHERE a.node_index < b.node_index AND distance < 8"""

PROTEIN_GRAPH_BUILD = f"""WITH {STRUCTURE_CTES}
SELECT structure_id,
       CASE WHEN coalesce(pdbs[1], '') = '' THEN 'no_text'
            WHEN structure_id IN (SELECT structure_id FROM first_model) THEN 'ok' ELSE 'no_model' END AS status,
       (SELECT count(*) FROM first_model t WHERE t.structure_id = f.structure_id) AS atoms,
       (SELECT count(*) FROM residues t WHERE t.structure_id = f.structure_id) AS residue_rows,
       (SELECT count(*) FROM nodes t WHERE t.structure_id = f.structure_id) AS nodes,
       (SELECT count(DISTINCT chain_id) FROM nodes t WHERE t.structure_id = f.structure_id) AS chains,
       (SELECT count(*) FROM edges t WHERE t.structure_id = f.structure_id) AS edges
FROM fold_responses f"""

STRUCTURE_SUMMARY = (
    f"SELECT * EXCLUDE (status) FROM ({PROTEIN_GRAPH_BUILD}) WHERE status = 'ok'"
)

SEQUENCE_EXTEND = f"WITH {BASE_CTES} FROM extended"

SEQUENCE_LINES = f"""WITH {BASE_CTES}
SELECT sequence_id, position // 30 AS line_index, min(position) AS line_offset,
       string_agg(base, '' ORDER BY position) AS bases, list(probability ORDER BY position) AS probabilities
FROM bases GROUP BY 1, 2"""

BASE_CONFIDENCE = (
    f"WITH {BASE_CTES} SELECT *, {CONFIDENCE_CLASS_EXPR} AS confidence FROM bases"
)

SEQUENCE_SEGMENTS = f"""WITH {BASE_CTES}
SELECT *, {CONFIDENCE_CLASS_EXPR} AS confidence FROM (
    SELECT a.sequence_id, a.position, a.position // 30 AS line_index, a.base || b.base AS pair,
           coalesce((a.probability + b.probability) / 2, a.probability, b.probability) AS probability
    FROM bases a JOIN bases b ON a.sequence_id = b.sequence_id AND b.position = a.position + 1
    WHERE a.position // 30 = b.position // 30
)"""

DNA_BACKGROUND_MODEL = f"""WITH {BASE_CTES},
runs AS (
    SELECT sequence_id, in_prompt, upper(lag(base, 3) OVER w || lag(base, 2) OVER w || lag(base) OVER w || base) AS run
    FROM bases WINDOW w AS (PARTITION BY sequence_id ORDER BY position) QUALIFY regexp_full_match(run, '[ACGT]+')
),
learned AS (
    SELECT run, count(*) FILTER (in_prompt) AS seen, sum(seen) OVER (PARTITION BY run[1:3]) AS total
    FROM runs GROUP BY 1
),
scored AS (
    SELECT sequence_id, ln((seen + 1) / (total + 4)) AS score FROM runs JOIN learned USING (run) WHERE NOT in_prompt
)
SELECT sequence_id, count(score)::INT AS scored_bases, avg(score) AS mean_log_probability
FROM dna_sequences LEFT JOIN scored USING (sequence_id) GROUP BY 1"""

DESIGN_CONFIDENCE = f"""WITH {BASE_CTES}, {STRUCTURE_CTES},
scores AS (
    SELECT sequence_id, count(*)::INT AS scored, avg(probability) AS mean_probability,
           avg((probability >= 0.4)::INT) AS confident_share
    FROM bases WHERE probability IS NOT NULL GROUP BY 1
),
best AS (
    SELECT sequence_id, structure_id AS best_structure, avg(b_factor::DECIMAL(11, 5)) AS best_confidence
    FROM residues JOIN fold_responses USING (structure_id)
    WHERE record_name = 'ATOM' AND b_factor IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY sequence_id ORDER BY best_confidence DESC, structure_id) = 1
)
SELECT sequence_id, coalesce(scored, 0) AS scored_bases, mean_probability, confident_share,
       (SELECT count(*) FROM fold_responses f WHERE f.sequence_id = s.sequence_id) AS structures,
       best_structure, best_confidence
FROM dna_sequences s LEFT JOIN scores USING (sequence_id) LEFT JOIN best USING (sequence_id)"""

DNA_PROTEIN_CANDIDATES = f"""
WITH forward AS (
    SELECT sequence_id, coalesce(length(prompt), 0) AS given,
        upper(regexp_replace(concat(prompt, sequence), '[^ACGTacgt]', 'N', 'g')) AS bases
    FROM dna_sequences
), strands AS (
    SELECT *, '+' AS strand FROM forward
    UNION ALL SELECT sequence_id, given, reverse(translate(bases, 'ACGT', 'TGCA')), '-' FROM forward
), codons AS (
    SELECT sequence_id, strand, given, length(bases) AS size, place,
        [instr('TCAG', bases[place + n]) - 1 FOR n IN range(3)] AS digits,
        if(-1 IN digits, 'X', '{GENETIC_CODE}'[16 * digits[1] + 4 * digits[2] + digits[3] + 1]) AS residue
    FROM (SELECT *, unnest(range(1, length(bases) - 1)) AS place FROM strands)
), stretches AS (
    SELECT *, min(place + 2) FILTER (residue = '*') OVER (
        PARTITION BY sequence_id, strand, place % 3 ORDER BY place DESC) AS stop
    FROM codons
), opened AS (
    SELECT *, min(place) FILTER (residue = 'M') OVER (PARTITION BY sequence_id, strand, stop) AS start
    FROM stretches WHERE stop IS NOT NULL AND residue != '*'
), found AS (
    SELECT sequence_id, strand, given, if(strand = '+', start, size + 1 - stop)::INT AS first_base,
        if(strand = '+', stop, size + 1 - start)::INT AS last_base, string_agg(residue, '' ORDER BY place) AS protein
    FROM opened WHERE place >= start GROUP BY ALL
)
SELECT * EXCLUDE given, len([n FOR n IN range(first_base, last_base + 1) IF n > given])::INT AS generated_bases
FROM found
"""
