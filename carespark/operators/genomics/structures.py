"""Residue graphs of protein structures, as node and edge tables.

Each structure is parsed from a single text value, which bounds its size, and only one atom per residue is
shuffled. The same partitioning by structure is reused for the nodes, backbone edges and backbone fragments.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from carespark.operators.joins import many_to_many_join
from carespark.session import get_parallelism, write_through
from carespark.sources.pdb import read_atoms
from carespark.validation import require_positive

ALPHA_CARBON = "CA"
CONTACT_DISTANCE_ANGSTROM = 8.0
SORTED_ROWS_PER_TASK = 500_000


def _chain_window() -> WindowSpec:
    return Window.partitionBy("structure_id", "chain_id").orderBy("node_index")


def is_residue_row(atom_name: str = ALPHA_CARBON) -> Column:
    """Match the representative atom of a residue: ``atom_name`` at the first or only alternate location."""
    return (F.col("atom_name") == atom_name) & F.col("alt_loc").isin("", "A")


def residue_rows(atoms: DataFrame, atom_name: str = ALPHA_CARBON) -> DataFrame:
    """Filter to the representative atoms of residues, normalizing a blank alternate location to ``A``."""
    return atoms.filter(is_residue_row(atom_name)).withColumn("alt_loc", F.lit("A"))


def num_partitions_for_residues(spark: SparkSession, residues: int) -> int:
    """Return the number of partitions to use for sorting the given number of residues."""
    return max(get_parallelism(spark), math.ceil(residues / SORTED_ROWS_PER_TASK))


def num_sort_partitions(residues: DataFrame) -> int:
    """Return the number of partitions to use for sorting the stored residue rows.

    Uses the row count, because the rows compress so well that partitions sized by bytes exceed task memory.
    """
    return num_partitions_for_residues(residues.sparkSession, residues.count())


def residue_nodes(
    atoms: DataFrame, atom_name: str = ALPHA_CARBON, num_partitions: int | None = None
) -> DataFrame:
    """Build one node per ``chain:residue name:residue number`` from the atoms of a single model.

    Each node is located at its residue's first ``atom_name`` atom. ``node_index`` orders the nodes within a
    structure: ATOM records before HETATM records, then by line number. Rows are repartitioned by structure
    into ``num_partitions`` partitions, by default one per task slot.
    """
    record_order = Window.orderBy("record_name", "line_no")
    return (
        residue_rows(atoms, atom_name)
        .filter("residue_number IS NOT NULL")
        .repartition(
            num_partitions or get_parallelism(atoms.sparkSession), "structure_id"
        )
        .withColumn(
            "node_id", F.expr("concat_ws(':', chain_id, residue_name, residue_number)")
        )
        .withColumn(
            "_repeat",
            F.row_number().over(record_order.partitionBy("structure_id", "node_id")),
        )
        .filter("_repeat = 1")
        .withColumn(
            "node_index",
            F.row_number().over(record_order.partitionBy("structure_id")) - 1,
        )
        .select(
            "structure_id",
            "node_id",
            "node_index",
            "chain_id",
            "residue_name",
            "residue_number",
            "x_coord",
            "y_coord",
            "z_coord",
            "b_factor",
        )
    )


def backbone_edges(nodes: DataFrame) -> DataFrame:
    """Build an edge from each node to the next in its chain if their residue numbers differ by exactly 1."""
    next_node = F.lead(F.struct("node_id", "residue_number")).over(_chain_window())
    return (
        nodes.withColumn("next", next_node)
        .filter("abs(next.residue_number - residue_number) = 1")
        .selectExpr(
            "structure_id",
            "node_id AS src",
            "next.node_id AS dst",
            "'backbone_bond' AS kind",
        )
    )


def backbone_fragments(nodes: DataFrame) -> DataFrame:
    """Return the connected components of the backbone.

    A chain is a path graph, so a running count of chain breaks labels its components in a single pass.
    """
    is_bonded = F.abs(
        F.lag("residue_number").over(_chain_window()) - F.col("residue_number")
    ).eqNullSafe(1)
    return (
        nodes.withColumn("is_break", ~is_bonded)
        .withColumn("fragment", F.count_if("is_break").over(_chain_window()))
        .groupBy("structure_id", "chain_id", "fragment")
        .agg(
            F.min_by("node_id", "node_index").alias("first_node"),
            F.max_by("node_id", "node_index").alias("last_node"),
            F.count("*").alias("residues"),
        )
        .select("structure_id", "first_node", "last_node", "chain_id", "residues")
    )


def residue_contacts(
    nodes: DataFrame, below: float = CONTACT_DISTANCE_ANGSTROM
) -> DataFrame:
    """Find pairs of nodes in the same structure that are less than ``below`` angstroms apart.

    Each pair appears once, with the earlier node as ``src``. Nodes are binned into a grid of cubic cells with
    side ``below`` and compared only within their own cell and 13 of its 26 neighbours; symmetry covers the
    other 13. The cell is part of the join key, so a large structure is distributed across partitions.
    A skewed cell, as in a prediction that has collapsed to a single point, is also split across tasks.
    """
    require_positive(below=below)
    cell_columns = ("cube_x", "cube_y", "cube_z")
    binned_nodes = write_through(
        nodes.dropna(subset=["x_coord", "y_coord", "z_coord"]).selectExpr(
            "structure_id",
            *[f"floor({axis}_coord / {below}D) AS cube_{axis}" for axis in "xyz"],
            "node_index AS a_index",
            "struct(node_id, chain_id, residue_number, x_coord, y_coord, z_coord) AS a",
        )
    )
    offsets = [
        offset for offset in product((-1, 0, 1), repeat=3) if offset >= (0, 0, 0)
    ]
    offsets_expr = ", ".join(
        "named_struct('dx', {}, 'dy', {}, 'dz', {})".format(*offset)
        for offset in offsets
    )
    replicated_nodes = binned_nodes.selectExpr(
        "*", f"inline(array({offsets_expr}))"
    ).selectExpr(
        "structure_id",
        *[f"cube_{axis} + d{axis} AS cube_{axis}" for axis in "xyz"],
        "a_index AS b_index",
        "a AS b",
        "(dx, dy, dz) = (0, 0, 0) AS at_home",
    )
    squared_distance_expr = " + ".join(
        f"pow(a.{axis}_coord - b.{axis}_coord, 2)" for axis in "xyz"
    )
    return (
        many_to_many_join(
            replicated_nodes, binned_nodes, ["structure_id", *cell_columns]
        )
        .filter("NOT at_home OR a_index < b_index")
        .selectExpr(
            "structure_id",
            "if(a_index < b_index, a.node_id, b.node_id) AS src",
            "if(a_index < b_index, b.node_id, a.node_id) AS dst",
            f"sqrt({squared_distance_expr}) AS distance",
            "if(a.chain_id = b.chain_id, abs(a.residue_number - b.residue_number), NULL) AS separation",
        )
        .filter(F.col("distance") < below)
    )


def graph_sizes(
    atoms: DataFrame, nodes: DataFrame, edges: DataFrame, atom_name: str = ALPHA_CARBON
) -> DataFrame:
    """Count the ``atoms``, ``residue_rows``, ``nodes``, ``chains`` and ``edges`` of each structure that has atoms."""
    combined = (
        atoms.select("structure_id", is_residue_row(atom_name).alias("is_residue_row"))
        .unionByName(nodes.select("structure_id", "chain_id"), allowMissingColumns=True)
        .unionByName(edges.select("structure_id", "kind"), allowMissingColumns=True)
    )
    # Per-chain counts use hash aggregation. Collecting a set of chains would force each task to sort all its rows.
    chain_counts = combined.groupBy("structure_id", "chain_id").agg(
        F.count("is_residue_row").alias("atoms"),
        F.count_if("is_residue_row").alias("residue_rows"),
        F.count("chain_id").alias("nodes"),
        F.count("kind").alias("edges"),
    )
    return chain_counts.groupBy("structure_id").agg(
        *[F.sum(name).alias(name) for name in ("atoms", "residue_rows", "nodes")],
        F.count("chain_id").alias("chains"),
        F.sum("edges").alias("edges"),
    )


def select_best_structures(structures: DataFrame) -> DataFrame:
    """Count the ``structures`` per ``sequence_id`` and select the one whose model 1 has the highest confidence.

    Folding models store their confidence in the B-factor field. The mean over the alpha carbons uses decimal
    arithmetic, so equal means tie exactly and the smallest id is selected. B-factors too large for the decimal
    type are averaged as doubles, in ascending order.
    """
    confidences = (
        residue_rows(
            read_atoms(
                structures.select("sequence_id", "structure_id", "text"), model=1
            )
        )
        .filter("record_name = 'ATOM' AND b_factor IS NOT NULL")
        .groupBy("sequence_id", "structure_id")
        .agg(
            F.expr(
                "double(sum(try_cast(b_factor AS decimal(11, 5))) / count(*)) AS exact"
            ),
            F.expr("max(abs(b_factor)) < 1e6 AS fits"),
            F.expr("sort_array(collect_list(b_factor)) AS factors"),
        )
        .selectExpr(
            "sequence_id",
            "structure_id",
            "if(fits, exact, aggregate(factors, 0D, (mean, x) -> mean + x / size(factors))) AS confidence",
        )
    )
    all_structures = structures.selectExpr("sequence_id", "true AS listed")
    return (
        all_structures.unionByName(confidences, allowMissingColumns=True)
        .groupBy("sequence_id")
        .agg(
            F.count("listed").alias("structures"),
            F.expr(
                "min(if(confidence IS NULL, NULL, struct(-confidence, structure_id, confidence))) AS best"
            ),
        )
        .selectExpr(
            "sequence_id",
            "structures",
            "best.structure_id AS best_structure",
            "best.confidence AS best_confidence",
        )
    )
