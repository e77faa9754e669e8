"""Node degrees and connected components from per-task edge summaries, without materialising a row per edge."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.graphs.components import connected_components
from houselights.scratch import ScratchWorkspace

SUMMARY_SCHEMA = "node long, root long, n_links long"


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, using vectorised union-find."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def lists_overlap(
    lists: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each pair of lists, indexed by ``left`` and ``right``, has a value in common."""
    used_indices = np.flatnonzero(
        np.bincount(np.concatenate([left, right]), minlength=len(lists))
    )
    lists = lists.take(used_indices)
    values, value_indices = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    incidence = np.zeros((len(used_indices), len(values)), np.float32)
    incidence[lists.value_parent_indices().to_numpy(), value_indices] = 1
    return (incidence @ incidence.T)[
        np.searchsorted(used_indices, left), np.searchsorted(used_indices, right)
    ] > 0


def summarise_edges(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Summarise a task's edges as one row per non-isolated node, with its local component root and linked row count.

    ``left`` and ``right`` are indices into ``nodes``. Each node represents ``copies`` identical rows.
    """
    degrees = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    summary = {
        "node": nodes,
        "root": nodes[_find_component_roots(len(nodes), left, right)],
        "n_links": degrees.astype(np.int64),
    }
    return pa.record_batch(
        {name: column[degrees > 0] for name, column in summary.items()}
    )


def resolve_groups(
    nodes: DataFrame, summaries: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Add ``n_links`` and ``leader`` to a materialised table of ``node``, ``copies`` and ``first`` (the first copy).

    ``leader`` is the minimum ``first`` in the node's connected component. Copies of a node count as linked to each
    other. The summaries must count each edge between two nodes exactly once.
    """
    summaries = workspace.store(summaries)
    edges = (
        summaries.filter("node != root")
        .selectExpr("node AS src", "root AS dst")
        .distinct()
    )
    degrees = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = workspace.store(
        nodes.join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("copies") - 1)
        .withColumn("component", F.coalesce("component", "node"))
    )
    leaders = workspace.store(
        labelled.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return labelled.join(leaders, "component").drop("component")
