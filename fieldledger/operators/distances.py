"""Multi-source shortest paths over nodes that are linked by shared hubs.

The search advances one step per iteration, using joins. To avoid one iteration per link of a long chain,
chains are first contracted into weighted shortcuts by pointer doubling, which takes a number of
iterations logarithmic in the chain length. Lengths count node-hub links, so one hop has length two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.graph import normalize_links
from fieldledger.operators.joins import spread_join
from fieldledger.workspace import Scratch, materialize


def find_nearest_origin(
    links: DataFrame, node_col: str, hub_col: str, origins: DataFrame
) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for every node that can reach one of ``origins``.

    Ties go to the smallest origin. Nodes that share a hub are one hop apart. The search runs from hub
    to hub, only through nodes with multiple links; all other nodes are joined in once at the end.
    """
    links = materialize(normalize_links(links, node_col, hub_col).distinct())
    origins = origins.select(F.col(node_col).alias("node"))
    with Scratch() as scratch:
        origin_hubs = spread_join(links, origins, "node", "semi").groupBy(
            _hub_vertex("hub").alias("source")
        )
        origin_hubs = scratch.copy(
            origin_hubs.agg(
                F.lit(0).cast("long").alias("distance"), F.min("node").alias("origin")
            )
        )
        arcs = scratch.copy(_build_arcs(links))
        chain_vertices = (
            arcs.groupBy("source")
            .count()
            .filter("count = 2")
            .join(origin_hubs, "source", "anti")
        )
        arcs = scratch.copy(_flag_chain_vertices(arcs, chain_vertices.select("source")))
        chains = _find_chain_ends(arcs.filter("source_passes"), scratch)
        junctions = _propagate_distances(
            origin_hubs, scratch.copy(_contract_chains(arcs, chains)), scratch
        )
        reverse_arcs = chains.select(
            F.col("target").alias("source"), F.col("source").alias("target"), "length"
        )
        vertices = junctions.unionByName(
            _expand_frontier(reverse_arcs, junctions)
        ).filter(F.isnotnull("source.hub"))
        hubs = materialize(
            vertices.groupBy("source.hub").agg(
                F.min(F.struct("distance", "origin")).alias("route")
            )
        )

    hops = (F.col("route.distance") / 2 + 1).cast("int").alias("hops")
    routes = spread_join(links, hubs, "hub").select("node", hops, "route.origin")
    zero_hop_routes = origins.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("origin")
    )
    best = (
        routes.union(zero_hop_routes)
        .groupBy("node")
        .agg(F.min(F.struct("hops", "origin")).alias("best"))
    )
    return best.select(F.col("node").alias(node_col), "best.*")


def _hub_vertex(hub_col: str) -> Column:
    return F.struct(F.col(hub_col).alias("hub"), F.lit(None).cast("long").alias("node"))


def _build_arcs(links: DataFrame) -> DataFrame:
    """Return both directions of each edge. A node in two hubs becomes an edge between them; one in more, a vertex."""
    min_max_hubs = F.min("hub").alias("low"), F.max("hub").alias("high")
    node_stats = links.groupBy("node").agg(F.count("*").alias("hubs"), *min_max_hubs)
    direct_edges = (
        node_stats.filter("hubs = 2")
        .select(_hub_vertex("low"), _hub_vertex("high"), F.lit(2))
        .distinct()
    )
    node_vertex = F.struct(
        F.nullif("hub", "hub").alias("hub"), F.col("node").cast("long").alias("node")
    )
    star_edges = spread_join(links, node_stats.filter("hubs > 2"), "node", "semi")
    star_edges = star_edges.select(node_vertex, _hub_vertex("hub"), F.lit(1))
    directions = (
        F.struct(F.col(src).alias("source"), F.col(dst).alias("target"))
        for src, dst in ("ab", "ba")
    )
    return (
        direct_edges.union(star_edges)
        .toDF("a", "b", "length")
        .select(F.inline(F.array(*directions)), F.col("length").cast("long"))
    )


def _flag_chain_vertices(arcs: DataFrame, chain_vertices: DataFrame) -> DataFrame:
    flagged = arcs
    for endpoint in ("source", "target"):
        flags = chain_vertices.toDF(endpoint).withColumn(
            f"{endpoint}_passes", F.lit(True)
        )
        flagged = spread_join(flagged, flags, endpoint, "left", like=arcs)
    return flagged.fillna(False)


def _find_chain_ends(arcs: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow both arcs of each chain vertex to the junctions at the ends of its chain, by pointer doubling.

    Each unfinished path is extended with the path that continues onward from its target. Every unfinished
    chain completes at least one path per iteration, so when no path completes, only cycles remain.
    """
    paths = arcs.withColumns(
        {"first": F.col("target"), "previous": F.col("source")}
    ).drop("source_passes")
    prev_count = None
    pending_count = paths.filter("target_passes").count()
    while pending_count not in (0, prev_count):
        next_paths = paths.select(
            F.col("source").alias("target"), F.struct("*").alias("next")
        )
        extended = (
            paths.filter("target_passes")
            .join(next_paths, "target")
            .filter(F.col("next.first") != F.col("previous"))
        )
        length = (F.col("length") + F.col("next.length")).alias("length")
        extended = extended.select(
            "source",
            "first",
            length,
            "next.previous",
            "next.target",
            "next.target_passes",
        )
        prev_paths = paths
        paths = scratch.copy(paths.filter("NOT target_passes").unionByName(extended))
        scratch.release(prev_paths)
        prev_count = pending_count
        pending_count = paths.filter("target_passes").count()
    return paths.filter("NOT target_passes").select("source", "target", "length")


def _contract_chains(arcs: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the arcs between junctions, replacing each chain with one weighted arc in each direction."""
    agg_exprs = (
        F.min("target").alias("one"),
        F.max("target").alias("other"),
        F.sum("length").alias("length"),
    )
    shortcuts = chains.groupBy("source").agg(*agg_exprs).drop("source").distinct()
    direct_arcs = arcs.filter("NOT source_passes AND NOT target_passes").select(
        "source", "target", "length"
    )
    return direct_arcs.union(shortcuts).union(
        shortcuts.select("other", "one", "length")
    )


def _propagate_distances(
    origin_hubs: DataFrame, arcs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the minimum (``distance``, ``origin``) of each junction.

    Each iteration relaxes only the arcs out of junctions that improved in the previous one.
    """
    best = origin_hubs.withColumn("improved", F.lit(True))
    while not best.filter("improved").isEmpty():
        candidates = _expand_frontier(arcs, best.filter("improved")).withColumn(
            "improved", F.lit(True)
        )
        routes = (
            best.withColumn("improved", F.lit(False))
            .unionByName(candidates)
            .groupBy("source")
        )
        routes = routes.agg(
            F.min(F.struct("distance", "origin", "improved")).alias("route")
        )
        prev_best = best
        best = scratch.copy(routes.select("source", "route.*"))
        scratch.release(prev_best)
    return best.drop("improved")


def _expand_frontier(arcs: DataFrame, frontier: DataFrame) -> DataFrame:
    distance = (F.col("distance") + F.col("length")).alias("distance")
    return spread_join(arcs, frontier, "source").select(
        F.col("target").alias("source"), distance, "origin"
    )
