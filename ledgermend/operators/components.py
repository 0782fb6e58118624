"""Connected components, for grouping transitively linked records.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which shrinks long paths geometrically. High-degree roots are salted
or range-partitioned, so their neighbours never end up in a single task. Between steps, each task
also applies path compression within chunks of bounded size, which reduces the iteration count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, when

from ledgermend.operators.joins import lookup_join
from ledgermend.storage.sinks import write_table
from ledgermend.storage.workspace import materialize, scratch_folder

# Arrow batches hold 10,000 rows unless the session config overrides the default.
_BATCHES_PER_CHUNK = 25


def build_star_edges(
    nodes_df: DataFrame, join_keys: Sequence[str], hubs_df: DataFrame
) -> DataFrame:
    """Build an edge from each `node` to the `parent` with the same join key in `hubs_df`.

    A key shared by n nodes produces n - 1 edges instead of one edge per pair.
    """
    joined_df = lookup_join(nodes_df, materialize(hubs_df), join_keys, "inner")
    return (
        joined_df.where(col("node") != col("parent"))
        .select("node", "parent")
        .distinct()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the (`node`, `parent`) edges with its `component`'s minimum node id."""
    edges_df = edges_df.select("node", "parent")
    with scratch_folder(edges_df.sparkSession, "components") as scratch_dir:
        for iteration in count():
            edges_df = write_table(
                _compress_paths(edges_df), f"{scratch_dir}/{iteration}"
            )
            unconverged_df = write_table(
                _find_unconverged_nodes(edges_df), f"{scratch_dir}/{iteration}-torn"
            )
            if unconverged_df.isEmpty():
                break
            edges_df = _small_star(_large_star(edges_df, unconverged_df))
        node = explode(array("node", "parent")).alias("node")
        return materialize(
            edges_df.select(node, col("parent").alias("component")).distinct()
        )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum reachable node for each node 0, 1, ... of an in-memory graph."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents or are both child and parent, with their `lowest` parent."""
    grouped = edges_df.union(edges_df.select("parent", "parent")).groupBy("node")
    parent_bounds_df = grouped.agg(
        F.min("parent").alias("lowest"), F.max("parent").alias("highest")
    )
    return parent_bounds_df.where("lowest != highest").drop("highest")


def _large_star(edges_df: DataFrame, unconverged_df: DataFrame) -> DataFrame:
    """Repoint each materialized edge from its parent to that parent's minimum parent."""
    joined_df = lookup_join(
        edges_df, unconverged_df.withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent.

    Path compression leaves at most one edge per node per chunk, so window partitions stay small.
    """
    with_min_parent_df = edges_df.withColumn(
        "lowest", F.min("parent").over(Window.partitionBy("node"))
    )
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return with_min_parent_df.select(child.alias("node"), col("lowest").alias("parent"))


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Range-partition edges by parent and node, which splits large stars, then compress paths."""
    return edges_df.orderBy("parent", "node").mapInArrow(
        _compress_chunk_paths, edges_df.schema
    )


def _compress_chunk_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to the minimum node reachable within its chunk of edges."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.concat_batches(chunk)
        nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
        src, dst = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        roots = local_connected_components(src, dst, len(nodes))
        child_indices = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(child_indices), nodes.take(roots[child_indices])], edges.schema
        )
