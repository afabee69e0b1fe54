"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from boxmart.functions.columns import alias_columns
from boxmart.llm.rows import salted_join
from boxmart.sources.scratch import (
    delete_materialised,
    materialise,
    materialise_with_metrics,
)

_EDGES_PER_FILE = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its component, given undirected edges (``a``, ``b``).

    Root nodes have no row of their own. Self-loops and edges with a null endpoint are ignored. The iteration count
    grows with the logarithm of the component size, the edge count never increases, and high-degree nodes are salted.
    """
    directed_edges = edges.filter(col("a") != col("b")).select(
        *alias_columns(node=greatest("a", "b"), root=least("a", "b"))
    )
    links, metrics = materialise_with_metrics(
        directed_edges.distinct(), "links", links=F.count("*")
    )
    step = _large_star
    while metrics["links"] and (pending_steps := _get_pending_steps(links)):
        previous_links, step = links, next(
            (candidate for candidate in pending_steps if candidate is not step), step
        )
        links = materialise(
            step(links).distinct().coalesce(metrics["links"] // _EDGES_PER_FILE + 1),
            "links",
        )
        delete_materialised(previous_links)
    return links


def _get_pending_steps(links: DataFrame) -> list[Callable[[DataFrame], DataFrame]]:
    """Return the steps that would still change the graph, or an empty list once every component is a star."""
    endpoints = links.selectExpr("node", "1 AS lower", "0 AS higher").union(
        links.selectExpr("root", "0", "1")
    )
    degrees = endpoints.groupBy("node").agg(
        *alias_columns(lower=F.sum("lower"), higher=F.sum("higher"))
    )
    fork_count, chain_count = degrees.selectExpr(
        "count_if(lower > 1)", "count_if(lower > 0 AND higher > 0)"
    ).first()
    return [
        step
        for step, count in ((_small_star, fork_count), (_large_star, chain_count))
        if count
    ]


def _min_neighbours(links: DataFrame, key: str) -> DataFrame:
    return links.groupBy("node").agg(F.min("root")).toDF(key, "lowest")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = salted_join(
        links, _min_neighbours(links, "root"), "root", spread_by="node", how="left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        links, _min_neighbours(links, "node"), "node", spread_by="root"
    )
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(*alias_columns(node=node, root=col("lowest")))
