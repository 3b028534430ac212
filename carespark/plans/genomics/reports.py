"""Named genomics reports. Each takes a SparkSession and a dataset directory, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carespark.operators.genomics import sequences, structures
from carespark.operators.genomics.structures import ALPHA_CARBON
from carespark.plans.genomics import jobs
from carespark.session import cut_lineage, new_scratch_folder
from carespark.sources import datasets, pdb, tables


def _load_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.load_repartitioned(spark, data_dir, "dna_sequences")


def _load_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    return pdb.extract_first_structures(
        datasets.load_repartitioned(spark, data_dir, "fold_responses")
    )


def pdb_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ATOM and HETATM records of every structure and model as one typed table."""
    return pdb.read_atoms(_load_structures(spark, data_dir).drop("sequence_id"))


def pdb_model(spark: SparkSession, data_dir: str, model: int = 1) -> DataFrame:
    """Return the atoms of the given model, excluding structures where that model has no ATOM record."""
    return pdb.read_atoms(_load_structures(spark, data_dir).drop("sequence_id"), model)


def pdb_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each structure's header metadata and list of models."""
    return pdb.read_headers(_load_structures(spark, data_dir))


def pdb_residues(
    spark: SparkSession, data_dir: str, model: int = 1, atom_name: str = ALPHA_CARBON
) -> DataFrame:
    """Filter the atoms of the given model to the representative atoms of its residues."""
    return structures.residue_rows(pdb_model(spark, data_dir, model), atom_name)


def residue_nodes(
    spark: SparkSession, data_dir: str, model: int = 1, atom_name: str = ALPHA_CARBON
) -> DataFrame:
    """Return one labelled graph node per residue of each structure."""
    return structures.residue_nodes(pdb_model(spark, data_dir, model), atom_name)


def backbone_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bonds between consecutive residues of each chain."""
    return structures.backbone_edges(residue_nodes(spark, data_dir))


def backbone_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each backbone, to detect chain breaks."""
    return structures.backbone_fragments(residue_nodes(spark, data_dir))


def residue_contacts(
    spark: SparkSession,
    data_dir: str,
    below: float = structures.CONTACT_DISTANCE_ANGSTROM,
) -> DataFrame:
    """Return the residue pairs that are less than ``below`` angstroms apart."""
    return structures.residue_contacts(residue_nodes(spark, data_dir), below)


def structure_summary(
    spark: SparkSession, data_dir: str, model: int = 1, atom_name: str = ALPHA_CARBON
) -> DataFrame:
    """Return atom, node and edge counts per structure without writing any files or tables."""
    atoms_df = pdb_model(spark, data_dir, model)
    nodes_df = cut_lineage(structures.residue_nodes(atoms_df, atom_name))
    return structures.graph_sizes(
        atoms_df, nodes_df, structures.backbone_edges(nodes_df), atom_name
    )


def protein_graph_build(
    spark: SparkSession, data_dir: str, model: int = 1, atom_name: str = ALPHA_CARBON
) -> DataFrame:
    """Export the PDB files, build the atom, node and edge tables, and return each structure's graph size."""
    responses_df = datasets.load(spark, data_dir, "fold_responses")
    pdb_folder = new_scratch_folder(spark, "structures")
    namespace = tables.create_scratch_namespace(spark, "graphs")
    return jobs.build_graphs(responses_df, pdb_folder, namespace, model, atom_name)


def sequence_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each prompt with its continuation and align the probabilities with the full sequence."""
    extended_df = sequences.with_full_sequence(
        datasets.load(spark, data_dir, "dna_sequences")
    )
    return extended_df.select(
        "sequence_id", "prompt_length", "full_sequence", "full_probs"
    )


def sequence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each full sequence and its probabilities into lines."""
    return sequences.split_into_lines(_load_sequences(spark, data_dir))


def base_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each base of each full sequence by model confidence."""
    return sequences.base_confidence(_load_sequences(spark, data_dir))


def sequence_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair of adjacent bases to identify low-confidence regions of a generated sequence."""
    return sequences.adjacent_base_pairs(_load_sequences(spark, data_dir))


def dna_background_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each generated continuation against a background model built from all prompts."""
    return sequences.score_continuations(_load_sequences(spark, data_dir))


def design_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sequence's confidence to that of its best structure, to prioritize designs for follow-up."""
    scores_df = sequences.generation_scores(
        datasets.load(spark, data_dir, "dna_sequences")
    )
    best_structures_df = structures.select_best_structures(
        _load_structures(spark, data_dir)
    )
    return scores_df.join(best_structures_df, "sequence_id", "left").fillna(
        0, ["structures"]
    )


def dna_protein_candidates(
    spark: SparkSession, data_dir: str, min_length: int = 0
) -> DataFrame:
    """Translate the open reading frames of each extended DNA sequence into amino acid sequences for a folding model."""
    table = f"{tables.create_scratch_namespace(spark, 'proteins')}.candidates"
    return jobs.publish_candidates(_load_sequences(spark, data_dir), table, min_length)
