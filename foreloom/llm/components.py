"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreloom.llm.tasks import ship_package
from foreloom.scaling.lookup import join_materialized
from foreloom.scaling.sizing import MAX_GROUP_ROWS
from foreloom.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of an ``(a, b)`` edge list with a ``component``, identified by one of its member nodes.

    Uses randomized graph contraction: each round maps every node to the lowest-hash node among itself
    and its neighbours, and merges nodes with the same target. This shrinks both chains and stars by a
    constant factor per round, until the remaining edges fit in a single task.
    """
    ship_package(edges_df.sparkSession)
    edges, mappings = edges_df.select("a", "b"), []
    while edges.count() > MAX_GROUP_ROWS.of(edges_df):
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        min_neighbour = F.min_by(
            "neighbour", F.xxhash64("neighbour", F.lit(len(mappings)))
        ).alias("component")
        mappings.append(materialize(neighbours.groupBy("node").agg(min_neighbour)))
        contracted = map_to_components(
            map_to_components(edges, "a", mappings[-1], "b"), "b", mappings[-1], "a"
        )
        edges = materialize(
            contracted.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    components = materialize(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )
    )
    for mapping in reversed(mappings):
        components = materialize(
            map_to_components(mapping, "component", components, "node")
        )
    return components


def map_to_components(
    df: DataFrame, column: str, components: DataFrame, salt_column: str
) -> DataFrame:
    """Replace the node ids in ``column`` with their materialized component ids. Unmatched nodes keep their own id."""
    lookup_df = components.selectExpr(f"node AS {column}", "component AS _label")
    joined_df = join_materialized(df, lookup_df, [column], salt_column)
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pairs = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    nodes, endpoints = np.unique(
        np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while np.any(roots[endpoints[0]] != roots[endpoints[1]]):
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
