"""Batch jobs that extend DNA prompts, fold the results and build graphs of the structures.

The caller supplies both models as loaders. A model takes a request dict and returns its response
as a JSON string. Each job checkpoints its inference results, so reusing a DataFrame does not rerun inference.
With ``resume``, a job reuses the output files of a previous run and calls the model only for the remaining sequences.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions.paths import encode_file_stem
from carespark.operators.genomics import sequences as dna
from carespark.operators.genomics import structures as graphs
from carespark.operators.genomics import translation
from carespark.operators.joins import lookup_join
from carespark.operators.models import (
    NO_RETRIES,
    ModelLoader,
    RetryPolicy,
    call_model_to_files,
)
from carespark.operators.sizing import spread
from carespark.session import cut_lineage, temporary_settings, write_through
from carespark.sources import pdb, tables
from carespark.sources.files import export_files, with_content

GENERATION_RESPONSE_SCHEMA = "sequence string, sampled_probs array<double>"


@dataclass(frozen=True)
class GenerationParams:
    """Output length (in bases) and sampling parameters for a generation request."""

    num_tokens: int = 102
    top_k: int = 4
    top_p: float = 1
    temperature: float = 0.7
    enable_sampled_probs: bool = True


DEFAULT_PARAMS = GenerationParams()


def _file_name(key_col: str, extension: str) -> Column:
    return F.concat(encode_file_stem(key_col), F.lit(extension))


def generate_sequences(
    prompts: DataFrame,
    load_model: ModelLoader,
    reply_folder: str,
    params: GenerationParams = DEFAULT_PARAMS,
    concurrency: int | None = None,
    retries: RetryPolicy = NO_RETRIES,
    resume: bool = False,
) -> DataFrame:
    """Extend each ``prompt``, save each response as ``<sequence_id>.json``, and return the parsed responses.

    The columns are ``sequence_id``, ``full_sequence``, ``full_probs`` (null at prompt positions) and ``error``.
    """

    def predict(model, prompt):
        return model({"sequence": prompt, **asdict(params)})

    key_cols = ["sequence_id", "prompt"]
    file_name = _file_name("sequence_id", ".json")
    call_options = {"retries": retries, "concurrency": concurrency, "resume": resume}
    saved_df = cut_lineage(
        call_model_to_files(
            prompts,
            load_model,
            predict,
            ["prompt"],
            key_cols,
            reply_folder,
            file_name,
            **call_options,
        )
    )
    responses_df = with_content(saved_df).select(
        *key_cols,
        "error",
        F.from_json(F.col("content").cast("string"), GENERATION_RESPONSE_SCHEMA).alias(
            "reply"
        ),
    )
    return dna.with_full_sequence(
        responses_df.select(*key_cols, "error", "reply.*")
    ).selectExpr(
        "sequence_id",
        "if(sequence IS NULL, NULL, full_sequence) AS full_sequence",
        "if(sequence IS NULL, NULL, full_probs) AS full_probs",
        "coalesce(error, if(sequence IS NULL, 'the reply has no sequence', NULL)) AS error",
    )


def _fold_sequences(
    sequences: DataFrame,
    load_model: ModelLoader,
    pdb_folder: str,
    keep: Sequence[str] = ("sequence_id",),
    **call_options,
) -> DataFrame:
    """Fold each ``full_sequence``, write a PDB file, and return the ``keep`` columns, ``error`` and ``local_path``."""

    def predict(model, sequence):
        structures = json.loads(model({"sequence": sequence})).get("pdbs")
        if not structures or not isinstance(structures, list):
            raise ValueError("the reply has no structure")
        return structures[0]

    file_name = _file_name("sequence_id", ".pdb")
    saved_df = call_model_to_files(
        sequences,
        load_model,
        predict,
        ["full_sequence"],
        keep,
        pdb_folder,
        file_name,
        **call_options,
    )
    return cut_lineage(saved_df)


def _read_saved_structures(folded_df: DataFrame) -> DataFrame:
    content_df = with_content(folded_df.filter("error IS NULL"))
    return content_df.selectExpr(
        "string(sequence_id) AS structure_id", "string(content) AS text"
    )


def predict_structures(
    sequences: DataFrame,
    load_model: ModelLoader,
    pdb_folder: str,
    concurrency: int | None = None,
    retries: RetryPolicy = NO_RETRIES,
    resume: bool = False,
) -> DataFrame:
    """Fold each ``full_sequence`` and save the first predicted structure as ``<sequence_id>.pdb``.

    Sequences are sent untranslated, so use :func:`fold_candidates` for models that expect amino acids. Returns
    each sequence's ``file_name`` with the ``atoms`` and ``last_residue`` read from the file, or its ``error``.
    """
    folded_df = _fold_sequences(
        sequences,
        load_model,
        pdb_folder,
        retries=retries,
        concurrency=concurrency,
        resume=resume,
    )
    sizes_df = (
        pdb.read_atoms(_read_saved_structures(folded_df))
        .filter("record_name = 'ATOM'")
        .groupBy("structure_id")
        .agg(F.count("*").alias("atoms"), F.max("residue_number").alias("last_residue"))
    )
    return folded_df.join(
        sizes_df, F.expr("string(sequence_id) = structure_id"), "left"
    ).selectExpr(
        "sequence_id",
        "substring_index(local_path, '/', -1) AS file_name",
        "if(error IS NULL, int(coalesce(atoms, 0)), NULL) AS atoms",
        "last_residue",
        "error",
    )


def _publish_bucketed_table(
    df: DataFrame, table: str, buckets: int | None
) -> DataFrame:
    """Publish ``df`` bucketed by ``structure_id``, so that reads preserve its existing ``buckets`` partitions."""
    spark = df.sparkSession
    if buckets is None or buckets > int(
        spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
    ):
        return tables.publish_table(df, table)
    # Each task writes a single bucket, but Spark still sorts by bucket unless concurrent file writers are enabled.
    with temporary_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": 2}):
        return tables.publish_table(df, table, (buckets, "structure_id"))


def publish_graphs(
    structures: DataFrame,
    namespace: str,
    model: int = 1,
    atom_name: str = graphs.ALPHA_CARBON,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the ``atoms``, ``nodes`` and ``edges`` tables in a namespace, and return counts per structure.

    Pass ``buckets`` if the input is already hash-partitioned by ``structure_id`` into that many partitions. Atoms and
    nodes are then written bucketed without a shuffle, unless sorting the residues requires more partitions.
    """
    parsed_df = pdb.read_atoms(structures.select("structure_id", "text"), model)
    atoms_df = _publish_bucketed_table(parsed_df, f"{namespace}.atoms", buckets)
    num_partitions = max(
        graphs.num_sort_partitions(graphs.residue_rows(atoms_df, atom_name)),
        buckets or 1,
    )
    node_buckets = num_partitions if buckets else None
    nodes_df = _publish_bucketed_table(
        graphs.residue_nodes(atoms_df, atom_name, num_partitions),
        f"{namespace}.nodes",
        node_buckets,
    )
    edges_df = tables.publish_table(
        graphs.backbone_edges(nodes_df.repartition(num_partitions, "structure_id")),
        f"{namespace}.edges",
    )
    return graphs.graph_sizes(atoms_df, nodes_df, edges_df, atom_name)


def build_graphs(
    responses: DataFrame,
    pdb_folder: str,
    namespace: str,
    model: int = 1,
    atom_name: str = graphs.ALPHA_CARBON,
) -> DataFrame:
    """Save folding responses as PDB files, publish their graphs, and return the status and counts per response.

    ``status`` is ``no_text``, ``no_model`` if the selected model has no ATOM record, or ``ok``.
    """
    structures_df = spread(
        pdb.extract_first_structures(responses).select("structure_id", "text")
    )
    saved_df = cut_lineage(
        export_files(
            structures_df,
            pdb_folder,
            _file_name("structure_id", ".pdb"),
            "text",
            ["structure_id"],
        )
    )
    content_df = with_content(spread(saved_df.dropna(subset="local_path").distinct()))
    sizes_df = publish_graphs(
        content_df.selectExpr("structure_id", "string(content) AS text"),
        namespace,
        model,
        atom_name,
    )
    status_expr = "CASE WHEN local_path IS NULL THEN 'no_text' WHEN atoms IS NULL THEN 'no_model' ELSE 'ok' END AS status"
    return (
        saved_df.join(sizes_df, "structure_id", "left")
        .selectExpr("structure_id", status_expr, *sizes_df.columns[1:])
        .fillna(0)
    )


def design_structures(
    prompts: DataFrame,
    load_generator: ModelLoader,
    load_folding_model: ModelLoader,
    output_folder: str,
    namespace: str,
    params: GenerationParams = DEFAULT_PARAMS,
    concurrency: int | None = None,
    retries: RetryPolicy = NO_RETRIES,
    resume: bool = False,
) -> DataFrame:
    """Extend, score and fold every prompt, and publish the backbone graphs of the structures.

    Responses are written to ``output_folder/replies`` and structures to ``output_folder/structures``. A prompt that
    fails a stage skips the remaining stages, and its ``status`` identifies the failed stage.
    """
    call_options = {"retries": retries, "concurrency": concurrency, "resume": resume}
    generated_df = cut_lineage(
        generate_sequences(
            prompts, load_generator, f"{output_folder}/replies", params, **call_options
        )
    )
    scored_df = generated_df.selectExpr(
        "*",
        "length(full_sequence) AS bases",
        f"array_size(filter(full_probs, p -> p >= {dna.CONFIDENCE_THRESHOLD}D)) AS confident_bases",
    )
    extended_df = scored_df.filter("error IS NULL")
    pdb_folder = f"{output_folder}/structures"
    folded_df = _fold_sequences(
        extended_df,
        load_folding_model,
        pdb_folder,
        ["sequence_id", "bases"],
        **call_options,
    ).filter("error IS NULL")
    # Repartition the file paths by structure to avoid shuffling atoms later. Each base yields roughly one residue.
    buckets = graphs.num_partitions_for_residues(
        prompts.sparkSession, folded_df.agg(F.sum("bases")).first()[0] or 0
    )
    partitioned_df = folded_df.repartition(buckets, F.col("sequence_id").cast("string"))
    sizes_df = publish_graphs(
        _read_saved_structures(partitioned_df), namespace, buckets=buckets
    )
    graph_stats_df = folded_df.join(
        sizes_df, F.expr("string(sequence_id) = structure_id"), "left"
    )
    return scored_df.join(
        graph_stats_df.select("sequence_id", "nodes", "edges").fillna(0),
        "sequence_id",
        "left",
    ).selectExpr(
        "sequence_id",
        "CASE WHEN error IS NOT NULL THEN 'generation_failed'"
        " WHEN nodes IS NULL THEN 'folding_failed' ELSE 'ok' END AS status",
        "bases",
        "confident_bases",
        "nodes",
        "edges",
    )


def publish_candidates(
    sequences: DataFrame, table: str, min_length: int = 0
) -> DataFrame:
    """Translate the open reading frames of each extended DNA sequence, and publish and return the proteins.

    Both strands are read in all three frames. Proteins shorter than ``min_length`` are filtered out.
    """
    return tables.publish_table(
        translation.find_protein_candidates(sequences, min_length), table
    )


def fold_candidates(
    candidates: DataFrame,
    load_model: ModelLoader,
    pdb_folder: str,
    concurrency: int | None = None,
    retries: RetryPolicy = NO_RETRIES,
    resume: bool = False,
) -> DataFrame:
    """Fold each distinct ``protein`` once and join the results back to all matching candidates."""
    requests_df = translation.build_folding_requests(candidates)
    folded_df = predict_structures(
        requests_df, load_model, pdb_folder, concurrency, retries, resume
    )
    results_df = write_through(folded_df.withColumnRenamed("sequence_id", "protein_id"))
    return lookup_join(
        candidates.withColumn("protein_id", F.sha1("protein")),
        results_df,
        ["protein_id"],
    )
