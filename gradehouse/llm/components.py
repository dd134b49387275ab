"""Connected components by large-star and small-star steps (Kiveris et al., 2014), with local contraction.

The number of iterations is logarithmic in the component size. Between iterations, each task contracts a bounded
partition of the edges into stars, so most components converge early. A node's neighbours are only ever aggregated
to their minimum, so high-degree nodes don't cause task skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from gradehouse.llm.frames import materialise

EDGES_PER_TASK = 1_000_000


def _contract_local_components(edges: pa.Table) -> pa.Table:
    """Contract each component in a partition of edges into a star rooted at its smallest node."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = materialise(_min_root_per_node(edges).withColumnRenamed("node", "root"))
    return edges.join(min_roots, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(_min_root_per_node(edges), "node")
        .select(child.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("has_root", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), count("*").alias("degree")
    )
    return nodes.filter("has_root = 1 AND degree > 1").isEmpty()


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges = materialise(
        links.select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
    )
    while True:
        num_tasks = edges.count() // edges_per_task + 1
        partitions = edges.withColumn(
            "share", pmod(xxhash64("node", "root"), lit(num_tasks))
        ).groupBy("share")
        edges = materialise(
            partitions.applyInArrow(_contract_local_components, "node long, root long")
        )
        if num_tasks == 1 or _is_star_forest(edges):
            return edges
        edges = materialise(_small_star(_large_star(edges)))
