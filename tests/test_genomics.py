"""Tests for DNA sequence and protein structure jobs. All models, responses and structures are synthetic."""

import json
import re

import pytest

from carespark.operators.genomics import sequences, structures
from carespark.plans.genomics import jobs
from carespark.sources import datasets, pdb, tables
from tests.odd_datasets import make_atom_line
from tests.support import NO_BROADCAST_SETTINGS, assert_rows, physical_plan, settings


def test_456_bases_produce_16_lines_and_440_segments(spark):
    dna_df = spark.createDataFrame(
        [(1, "A" * 354, "C" * 102, [0.4] * 102)], datasets.SCHEMAS["dna_sequences"]
    )
    assert sequences.split_into_lines(dna_df).count() == 16
    assert_rows(
        sequences.adjacent_base_pairs(dna_df).groupBy("confidence").count(),
        [("confident", 98), ("unscored", 342)],
    )


def test_sequence_operators_scale_to_a_million_bases(spark):
    dna_df = spark.createDataFrame(
        [(1, "ACGT" * 250_000, "ACGA", [0.5])], datasets.SCHEMAS["dna_sequences"]
    )
    assert (
        sequences.base_confidence(dna_df)
        .filter("base = 'T' AND confidence = 'unscored'")
        .count()
        == 250_000
    )
    assert sequences.adjacent_base_pairs(dna_df).filter("pair = 'GA'").count() == 1
    assert sequences.score_continuations(dna_df).first().scored_bases == 4


def test_non_decimal_coordinates_parse_as_null(spark):
    text = "\n".join(
        make_atom_line(1, x=value)
        for value in ("NaN", "Infinity", "1d", "0x1p3", "", "-.5", "+2.", "1.5e2")
    )
    atoms_df = pdb.read_atoms(
        spark.createDataFrame([("s", text)], "structure_id string, text string")
    )
    assert [row.x_coord for row in atoms_df.orderBy("line_no").collect()] == [
        None
    ] * 5 + [-0.5, 2.0, 150.0]


def test_model_and_atom_name_are_configurable(spark, tmp_path, namespace):
    text = "\n".join(
        [
            "MODEL        1",
            make_atom_line(1),
            "ENDMDL",
            "MODEL        2",
            make_atom_line(1, "CB"),
            make_atom_line(2, "CB"),
            make_atom_line(2),
            "ENDMDL",
        ]
    )
    responses_df = spark.createDataFrame(
        [("_a/b", 1, [text]), ("one", 1, [make_atom_line(1)]), ("none", 1, [])],
        datasets.SCHEMAS["fold_responses"],
    )
    assert_rows(
        jobs.build_graphs(
            responses_df, str(tmp_path), namespace, model=2, atom_name="CB"
        ),
        [
            ("_a/b", "ok", 3, 2, 2, 1, 1),
            ("one", "no_model", 0, 0, 0, 0, 0),
            ("none", "no_text", 0, 0, 0, 0, 0),
        ],
    )
    assert_rows(
        spark.table(f"{namespace}.edges"),
        [("_a/b", "A:GLY:1", "A:GLY:2", "backbone_bond")],
    )
    assert (
        structures.residue_contacts(
            spark.table(f"{namespace}.nodes"), below=0.5
        ).count()
        == 1
    )


def load_generator():
    def model(request):
        assert (request["num_tokens"], request["top_k"], request["temperature"]) == (
            2,
            4,
            0.7,
        )
        return (
            "not JSON"
            if request["sequence"] == "?"
            else json.dumps(
                {"sequence": request["sequence"][0] * 2, "sampled_probs": [0.4, 0.1]}
            )
        )

    return model


def test_responses_are_persisted_reloaded_and_aligned(spark, tmp_path):
    prompts_df = spark.createDataFrame(
        [(1, "ac"), (-2, None), (3, "?")], "sequence_id bigint, prompt string"
    )
    model = load_generator()
    for _ in range(2):
        assert_rows(
            jobs.generate_sequences(
                prompts_df,
                lambda: model,
                str(tmp_path / "new"),
                jobs.GenerationParams(num_tokens=2),
            ),
            [
                (1, "acaa", [None, None, 0.4, 0.1], None),
                (-2, None, None, "'NoneType' object is not subscriptable"),
                (3, None, None, "the reply has no sequence"),
            ],
        )
    assert sorted(path.name for path in (tmp_path / "new").iterdir()) == [
        "1.json",
        "3.json",
    ]


def test_resumed_job_skips_sequences_with_saved_responses(spark, tmp_path):
    def generate(count, base, **options):
        prompts_df = spark.range(count).selectExpr("id AS sequence_id", "'A' AS prompt")
        response = json.dumps({"sequence": base})
        generated_df = jobs.generate_sequences(
            prompts_df, lambda: lambda request: response, str(tmp_path), **options
        )
        return generated_df.select("sequence_id", "full_sequence")

    generate(1, "C")
    assert_rows(generate(2, "G", resume=True), [(0, "AC"), (1, "AG")])
    assert_rows(generate(2, "T"), [(0, "AT"), (1, "AT")])


def test_failed_stage_skips_downstream_stages(spark, tmp_path, namespace):
    pdbs_by_sequence = {
        "AAA": [
            "\n".join([make_atom_line(1), make_atom_line(2), make_atom_line(9)]),
            "END",
        ],
        "CCC": [],
        "GGG": ["END"],
    }
    prompts_df = spark.createDataFrame(
        [(1, "A"), (2, "C"), (3, "G"), (4, "")], "sequence_id bigint, prompt string"
    )
    generator = load_generator()

    def folding_model(request):
        return json.dumps({"pdbs": pdbs_by_sequence[request["sequence"]]})

    assert_rows(
        jobs.design_structures(
            prompts_df,
            lambda: generator,
            lambda: folding_model,
            str(tmp_path),
            namespace,
            jobs.GenerationParams(num_tokens=2),
        ),
        [
            (1, "ok", 3, 1, 3, 1),
            (2, "folding_failed", 3, 1, None, None),
            (3, "ok", 3, 1, 0, 0),
            (4, "generation_failed", *[None] * 4),
        ],
    )
    assert sorted(path.name for path in (tmp_path / "structures").iterdir()) == [
        "1.pdb",
        "3.pdb",
    ]
    full_sequences_df = prompts_df.filter("prompt != ''").selectExpr(
        "sequence_id", "repeat(prompt, 3) AS full_sequence"
    )
    assert_rows(
        jobs.predict_structures(
            full_sequences_df, lambda: folding_model, str(tmp_path / "again")
        ),
        [
            (1, "1.pdb", 3, 9, None),
            (2, None, None, None, "the reply has no structure"),
            (3, "3.pdb", 0, None, None),
        ],
    )


def test_open_reading_frames_are_translated_and_each_protein_is_folded_once(
    spark, namespace, tmp_path
):
    rows = [
        (1, "cATGatgG", "ß?TGGtaaTAGATGCC", None),
        (2, None, "TTACATTTACAT", None),
        (3, None, None, None),
    ]
    dna_df = spark.createDataFrame(rows, datasets.SCHEMAS["dna_sequences"])
    expected = [
        (1, "+", 2, 16, "MMXW", 8),
        (2, "-", 1, 6, "M", 6),
        (2, "-", 7, 12, "M", 6),
    ]
    assert_rows(
        jobs.publish_candidates(dna_df, f"{namespace}.long", min_length=2), expected[:1]
    )
    candidates_df = jobs.publish_candidates(dna_df, f"{namespace}.all")
    assert_rows(candidates_df, expected)

    folded_df = jobs.fold_candidates(
        candidates_df,
        lambda: lambda request: json.dumps({"pdbs": [request["sequence"]]}),
        str(tmp_path),
    )
    assert sorted(
        (tmp_path / row.file_name).read_text() for row in folded_df.collect()
    ) == ["M", "M", "MMXW"]
    assert len(list(tmp_path.iterdir())) == 2


def test_graphs_are_sorted_in_bounded_partitions_and_counted_without_a_sort(
    spark, namespace, monkeypatch
):
    lines = [
        f"ATOM  {n:5d}  CA  ALA {chain}{n:4d}       0.000   0.000   0.000  1.00  0.00           C"
        for n, chain in enumerate("AAABB", 1)
    ]
    parallelism = spark.sparkContext.defaultParallelism
    structures_df = spark.createDataFrame(
        [(str(n), "\n".join(lines)) for n in range(20 * parallelism)],
        ["structure_id", "text"],
    )
    monkeypatch.setattr(structures, "SORTED_ROWS_PER_TASK", 50)
    sizes_df = jobs.publish_graphs(structures_df, namespace)
    assert "ObjectHashAggregate" not in physical_plan(
        sizes_df
    ) and "Sort" not in physical_plan(sizes_df)
    assert_rows(sizes_df, [(str(n), 5, 5, 5, 2, 3) for n in range(20 * parallelism)])
    assert all(
        len(spark.table(f"{namespace}.{name}").inputFiles()) > parallelism
        for name in ("nodes", "edges")
    )


def run_protein_design(spark, prompts, output_dir, namespace, residues=3):
    """Run the protein design job with stub models.

    Each prompt is extended by two bases and folded into a single chain of ``residues`` residues.
    Folding fails for sequences that contain ``C``.
    """
    generator = load_generator()
    pdb_text = "\n".join(make_atom_line(n + 1) for n in range(residues))

    def folding_model(request):
        return json.dumps({"pdbs": [] if "C" in request["sequence"] else [pdb_text]})

    prompts_df = spark.createDataFrame(prompts, "sequence_id bigint, prompt string")
    params = jobs.GenerationParams(num_tokens=2)
    return jobs.design_structures(
        prompts_df,
        lambda: generator,
        lambda: folding_model,
        str(output_dir),
        namespace,
        params,
    )


def test_designs_do_not_shuffle_residues_or_probabilities(
    spark, tmp_path, namespace, monkeypatch
):
    plans = {}
    original_publish = tables.publish_table
    parallelism = spark.sparkContext.defaultParallelism

    def capture_plan_and_publish(df, table, *buckets):
        plans[table.rpartition(".")[2]] = physical_plan(df)
        return original_publish(df, table, *buckets)

    monkeypatch.setattr(tables, "publish_table", capture_plan_and_publish)
    monkeypatch.setattr(structures, "SORTED_ROWS_PER_TASK", 30)
    with settings(spark, NO_BROADCAST_SETTINGS):
        designs_df = run_protein_design(
            spark, [(n, "A") for n in range(20 * parallelism)], tmp_path, namespace
        )
        plan_parts = re.split(r"\w+Join ", physical_plan(designs_df), maxsplit=1)
        assert_rows(
            designs_df, [(n, "ok", 3, 1, 3, 2) for n in range(20 * parallelism)]
        )
    assert "Exchange" not in plans["nodes"] + plans["edges"]
    assert "full_probs" not in plan_parts[0]
    for name in ("atoms", "nodes", "edges"):
        assert (
            parallelism
            < len(spark.table(f"{namespace}.{name}").inputFiles())
            <= 2 * parallelism
        )


def test_designs_with_more_residues_than_bases_are_sorted_in_bounded_partitions(
    spark, tmp_path, namespace, monkeypatch
):
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(structures, "SORTED_ROWS_PER_TASK", 100)
    designs_df = run_protein_design(
        spark,
        [(n, "A") for n in range(20 * parallelism)],
        tmp_path,
        namespace,
        residues=10,
    )
    assert_rows(designs_df, [(n, "ok", 3, 1, 10, 9) for n in range(20 * parallelism)])
    assert all(
        len(spark.table(f"{namespace}.{name}").inputFiles()) > parallelism
        for name in ("nodes", "edges")
    )


@pytest.mark.parametrize(
    ("prompts", "expected", "graphs"),
    [
        ([], [], []),
        (
            [(1, None), (2, "C")],
            [
                (1, "generation_failed", *[None] * 4),
                (2, "folding_failed", 3, 1, None, None),
            ],
            [],
        ),
        (
            [(1, "A"), (1, "A"), (None, "G")],
            [(1, "ok", 3, 1, 3, 2)] * 4 + [(None, "folding_failed", 3, 1, None, None)],
            ["1", None],
        ),
    ],
)
def test_designs_handle_empty_input_failures_duplicates_and_null_ids(
    spark, tmp_path, namespace, prompts, expected, graphs
):
    assert_rows(run_protein_design(spark, prompts, tmp_path, namespace), expected)
    nodes_df = spark.table(f"{namespace}.nodes").select("structure_id", "node_index")
    assert_rows(
        nodes_df,
        [(structure_id, index) for structure_id in graphs for index in range(3)],
    )
    edges_df = spark.table(f"{namespace}.edges").select("structure_id", "src", "dst")
    assert_rows(
        edges_df,
        [
            (structure_id, f"A:GLY:{n}", f"A:GLY:{n + 1}")
            for structure_id in graphs
            for n in (1, 2)
        ],
    )
