"""Distributed computation of a graph's connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltag.operators.joins import LookupTable
from reeltag.sources.storage import materialize

EDGE_SCHEMA = "node long, parent long"


def contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce ``(2, n)`` edges to at most one `EDGE_SCHEMA` row per node, keeping connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``root``.

    ``edges`` point from a ``node`` to a smaller ``parent``. Each iteration repoints every node to
    its smallest parent's smallest parent and turns its other edges into edges between parents.
    This pointer jumping halves path lengths. No component is collected in one place, and the joins
    spread large components across tasks.
    """
    edges = materialize(edges.mapInArrow(_contract_batches, EDGE_SCHEMA))
    while True:
        min_parents = edges.groupBy(F.col("node").alias("end")).agg(
            F.min("parent").alias("best")
        )
        parent_lookup = LookupTable(min_parents, ["end"])
        for endpoint, other_endpoint in (("node", "parent"), ("parent", "node")):
            edges = parent_lookup.join(
                edges.withColumn("end", F.col(endpoint)), other_endpoint, "left"
            )
            edges = edges.withColumn(
                f"above_{endpoint}", F.coalesce("best", endpoint)
            ).drop("end", "best")
        is_min_parent = F.col("parent") == F.col("above_node")
        new_endpoint = F.when(is_min_parent, F.col("node")).otherwise(
            F.col("above_node")
        )
        next_edges = materialize(
            edges.select(
                F.greatest(new_endpoint, "above_parent").alias("node"),
                F.least(new_endpoint, "above_parent").alias("parent"),
                (is_min_parent & (F.col("parent") == F.col("above_parent"))).alias(
                    "settled"
                ),
            ).distinct()
        )
        edges = next_edges.filter(F.col("node") != F.col("parent")).drop("settled")
        if next_edges.filter(~F.col("settled")).count() == 0:
            return edges.withColumnRenamed("parent", "root")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield contract_edges(np.stack([column.to_numpy() for column in batch.columns]))
