"""Connected components over nodes that are linked by shared hubs.

Nodes are 64-bit ids. A hub is anything that nodes have in common, such as a phone number or a group.
The nodes of a hub are never joined pairwise, so the work scales with the number of links rather than
quadratically with hub size. Every iteration is checkpointed to the shared directory, so losing an
executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.graph_pieces import offer_roots
from fieldledger.operators.joins import spread_join
from fieldledger.workspace import Scratch, materialize


def connected_components(links: DataFrame, node_col: str, hub_col: str) -> DataFrame:
    """Return the ``component`` (its smallest node id) and ``component_size`` of every node that shares a hub."""
    roots = find_roots(_build_star_edges(normalize_links(links, node_col, hub_col)))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return spread_join(roots, components, "root").select(
        F.col("node").alias(node_col), "component", "component_size"
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge (``a``, ``b``) to another node to a ``root`` that represents its component.

    Uses randomised contraction: each iteration ranks the nodes randomly and merges each into the
    lowest-ranked node that any task finds it connected to. This shrinks a graph of any shape by at least
    a constant factor, so even a long chain needs a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Scratch() as scratch:
        edges, edge_count = scratch.counted_copy(_simplify_edges(edges))
        root_mappings = []
        while edge_count or not root_mappings:
            root_mappings.append(
                scratch.copy(_choose_roots(edges, seed=len(root_mappings)))
            )
            contracted, edge_count = scratch.counted_copy(
                _contract_edges(edges, root_mappings[-1])
            )
            scratch.release(edges)
            edges = contracted

        roots = root_mappings.pop()
        while len(root_mappings) > 1:
            roots = scratch.copy(update_roots(root_mappings.pop(), roots))
        return materialize(
            update_roots(root_mappings[0], roots) if root_mappings else roots
        )


def update_roots(df: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Remap each ``root`` in ``df`` through the node-to-root ``root_mapping``, leaving unmatched roots unchanged."""
    lookup = root_mapping.select(
        F.col("node").alias("root"), F.col("root").alias("final")
    )
    joined = spread_join(df, lookup, "root", "left")
    return joined.withColumn("root", F.coalesce("final", "root")).select(df.columns)


def normalize_links(links: DataFrame, node_col: str, hub_col: str) -> DataFrame:
    """Select the link columns as ``node`` and ``hub``, dropping rows where either is null."""
    return links.select(
        F.col(node_col).alias("node"), F.col(hub_col).alias("hub")
    ).dropna()


def _build_star_edges(links: DataFrame) -> DataFrame:
    """Connect each node to the smallest node of each of its hubs."""
    centres = links.groupBy("hub").agg(
        F.min("node").alias("a"), F.count("*").alias("links")
    )
    shared_hubs = centres.filter(F.col("links") > 1).drop("links")
    return spread_join(links.withColumnRenamed("node", "b"), shared_hubs, "hub")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    candidates = ranked.mapInArrow(
        offer_roots, "node bigint, root bigint, root_rank bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("root", "root_rank").alias("root"))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint in ("a", "b"):
        contracted = spread_join(
            contracted, roots.withColumnRenamed("node", endpoint), endpoint, like=edges
        )
        contracted = contracted.drop(endpoint).withColumnRenamed("root", endpoint)
    return _simplify_edges(contracted)
