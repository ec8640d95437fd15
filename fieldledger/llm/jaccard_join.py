"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering based on it.

Shingle sets are compared within *tiles*: groups of sets in the same size band that share a signature.
Signatures are chosen so that every matching pair shares at least one. Within a tile, hashed bitmaps give an
upper bound on each overlap, and sorted arrays are intersected only for pairs that could reach the threshold.

Texts are split on ASCII whitespace, with A-Z lowercased. Rows with identical shingle sets, including
duplicate rows, map to a single *node* in the join. Null texts and texts without words never match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger.errors import SettingsError
from fieldledger.llm.documents import (
    select_keyed_texts,
    unwrap_rows,
    join_annotations,
    join_sparse_annotations,
    join_texts,
)
from fieldledger.llm.memory import use_small_batches
from fieldledger.llm.shingles import BAND_BITS, SimilarityConfig
from fieldledger.llm.words import to_arrow_hash_lists, slice_text_batches
from fieldledger.operators.graph import find_roots, update_roots
from fieldledger.operators.joins import spread_join
from fieldledger.operators.sieves import split_by_bitmap_filter
from fieldledger.session import register_pickle_by_value
from fieldledger.workspace import Scratch, materialize

register_pickle_by_value(__name__)

# Large tiles are split into blocks of roughly this many sets, or fewer if a block would exceed BLOCK_SHINGLES.
FIRST_BLOCK_SETS = 96
GRID_BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 21

# Boilerplate is detected from a sample. This only affects signature order, so it saves time without losing matches.
_PROBE_FRACTION = 0.02
_PROBE_TEXTS = 1_000_000
_COMMON_SIGNATURES = 1 << 17

_TILE_KEYS = ["band", "leader"]


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add or replace ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    An unmatched row gets its own id. Null ids are ignored unless every id in the component is null.
    """
    rows = join_annotations(docs, _build_clusters(docs, similarity))
    return unwrap_rows(
        rows, n_shingles=F.col("n_shingles"), component_id=F.col("first.doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, unchanged. Nulls sort last and ties are broken arbitrarily.

    Rows without words are always kept.
    """
    clusters = _build_clusters(docs, similarity)
    is_first = F.col("key") == F.col("first")
    duplicates = clusters.filter("n_shingles > 0").filter(
        ~is_first | (F.col("rows") > 1)
    )
    duplicates = materialize(duplicates.select("key", is_first.alias("one_stays")))
    rows = join_sparse_annotations(docs, duplicates)
    deduplicated = rows.filter(F.isnull("one_stays"))
    if not duplicates.filter("one_stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.filter("one_stays").dropDuplicates(["key"])
        )
    return unwrap_rows(deduplicated)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of representatives (``doc_id``, ``other_id``, ``jaccard``) and a membership table.

    The membership table maps each row's ``doc_id`` to its ``representative_id``, the smallest id among rows
    with the same shingle set. Pairs list the smaller id first. The number of pairs is quadratic in the size
    of a group of near duplicates.
    """
    with use_small_batches(docs.sparkSession), Scratch() as scratch:
        tables = _JoinTables(docs, similarity, scratch)
        members = tables.members.withColumns(
            {"root": F.col("node"), "stray": F.lit(True), "strays": F.col("members")}
        )
        edges = scratch.copy(
            tables.compare(_assign_grid_cells(members), spanning=False).distinct()
        )
        ids = scratch.copy(
            tables.rows.groupBy("node").agg(
                F.min("key.doc_id").alias("representative_id")
            )
        )
        edges_with_ids = edges
        for endpoint in ("a", "b"):
            edges_with_ids = spread_join(
                edges_with_ids,
                ids.toDF(endpoint, f"{endpoint}_id"),
                endpoint,
                like=edges,
            )
        sorted_ids = F.array_sort(F.array("a_id", "b_id"))
        pairs = edges_with_ids.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        )
        membership = spread_join(tables.rows, ids, "node").select(
            "key.doc_id", "representative_id"
        )
        return materialize(pairs), materialize(membership)


def _build_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``key`` with its row count (``rows``), ``n_shingles`` and the ``first`` key of its cluster."""
    with use_small_batches(docs.sparkSession), Scratch() as scratch:
        tables = _JoinTables(docs, similarity, scratch)
        keys = tables.rows.groupBy("key", "n_shingles").agg(
            F.min("node").alias("root"), F.count("*").alias("rows")
        )
        for roots in _iter_component_merges(tables, scratch):
            keys = scratch.copy(update_roots(keys, roots))
        first_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
        return materialize(
            spread_join(
                keys, keys.groupBy("root").agg(first_key.alias("first")), "root"
            ).drop("root")
        )


class _JoinTables:
    """Intermediate tables built before any shingle sets are compared.

    ``rows`` maps each row to its ``node``. ``members`` lists the nodes in each tile along with the tile size.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
    ) -> None:
        if similarity.words < 1 or not 0 < similarity.percent <= 100:
            raise SettingsError(
                "a shingle needs at least one word, and the threshold must be from 1 to 100 percent"
            )
        self._similarity = similarity
        texts = select_keyed_texts(docs)
        signatures = scratch.copy(
            _compute_signatures(texts, similarity).withColumn(
                "row_id", F.monotonically_increasing_id()
            )
        )
        first_ids = signatures.groupBy("digest").agg(F.min("row_id").alias("first_id"))
        node = (
            F.when(F.col("n_shingles") > 0, F.col("first_id"))
            .otherwise(F.col("row_id"))
            .alias("node")
        )
        rows = spread_join(signatures.drop("signatures"), first_ids, "digest")
        self.rows = scratch.copy(rows.select("key", "n_shingles", "row_id", node))

        nodes = self.rows.filter("row_id = node").select("node", "key", "n_shingles")
        self.members = _assign_tiles(signatures, nodes, scratch)
        scratch.release(signatures)
        candidates = scratch.copy(
            nodes.join(self.members.select("node").distinct(), "node").select(
                "key", "node"
            )
        )
        candidates = join_texts(candidates, texts).select("node", "text")
        self._sets = scratch.copy(
            candidates.mapInArrow(
                partial(_compute_shingle_sets, similarity),
                "node long, shingles array<long>",
            )
        )

    def narrow(self, members: DataFrame) -> None:
        """Filter out most sets absent from the materialized ``members`` table to reduce later shuffles."""
        self._sets, _ = split_by_bitmap_filter(self._sets, members, "node")

    def compare(self, cells: DataFrame, spanning: bool) -> DataFrame:
        """Return the similarity edges (``a``, ``b``, ``jaccard``) within each ``cell`` of each tile."""
        similarity = self._similarity

        def find_edges(cell: pa.Table) -> pa.Table:
            edge_type = pa.struct(
                [("a", pa.int64()), ("b", pa.int64()), ("jaccard", pa.float64())]
            )
            return pa.Table.from_struct_array(
                pa.array(list(similarity.links(cell, spanning)), edge_type)
            )

        cells = cells.select(
            *_TILE_KEYS, "cell", "node", "root", "stray", "probe", "target"
        ).join(self._sets, "node")
        return cells.groupBy(*_TILE_KEYS, "cell").applyInArrow(
            find_edges, "a long, b long, jaccard double"
        )


def _iter_component_merges(
    tables: _JoinTables, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield node-to-root mappings that produce the connected components when applied in order.

    The first pass searches each block of a tile independently, which connects most of a large group of near
    duplicates. Nodes outside a multi-block tile's largest component (flagged ``stray``) are then compared
    with the whole tile, so the only pairs skipped are those that are already connected.
    """
    members = tables.members.withColumns(
        {"root": F.col("node"), "blocks": _block_count("members", FIRST_BLOCK_SETS)}
    )
    roles = {
        "cell": _block_id(F.col("blocks")),
        **dict.fromkeys(("stray", "probe", "target"), F.lit(True)),
    }
    roots = find_roots(tables.compare(members.withColumns(roles), spanning=True))
    yield roots

    large_tile_members, member_count = scratch.counted_copy(
        update_roots(members.filter("blocks > 1"), roots)
    )
    if not member_count:
        return
    components = (
        large_tile_members.groupBy(*_TILE_KEYS, "root").count().groupBy(*_TILE_KEYS)
    )
    largest_root = F.max(F.struct("count", "root"))["root"]
    tiles = components.agg(
        largest_root.alias("largest"), (F.sum("count") - F.max("count")).alias("strays")
    )
    tiles, unresolved_count = scratch.counted_copy(tiles.filter("strays > 0"))
    if unresolved_count:
        tables.narrow(large_tile_members)
        large_tile_members = spread_join(
            large_tile_members, tiles, _TILE_KEYS
        ).withColumn("stray", F.col("root") != F.col("largest"))
        edges, edge_count = scratch.counted_copy(
            tables.compare(_assign_grid_cells(large_tile_members), spanning=True)
        )
        if edge_count:
            yield find_roots(edges)


def _block_count(count_col: str, max_sets: int) -> Column:
    sets_per_block = F.least(
        F.lit(max_sets), F.greatest(BLOCK_SHINGLES / F.pow(2, "band"), F.lit(2))
    )
    return F.ceil(F.col(count_col) / sets_per_block)


def _block_id(blocks: Column) -> Column:
    return F.pmod(F.xxhash64(*_TILE_KEYS, "node"), blocks)


def _assign_grid_cells(members: DataFrame) -> DataFrame:
    """Partition each tile into a grid, hashing ``stray`` nodes to grid rows and all members to grid columns."""
    n_rows = _block_count("strays", GRID_BLOCK_SETS)
    n_cols = _block_count("members", GRID_BLOCK_SETS)
    grid_row = _block_id(n_rows)
    grid_col = _block_id(n_cols)
    row_cells = F.sequence(grid_row * n_cols, (grid_row + 1) * n_cols - 1)
    col_cells = F.sequence(grid_col, n_rows * n_cols - 1, n_cols)
    cells = F.when(F.col("stray"), F.array_union(row_cells, col_cells)).otherwise(
        col_cells
    )
    cell = F.col("cell")
    roles = {
        "probe": F.col("stray") & (cell - cell % n_cols == grid_row * n_cols),
        "target": cell % n_cols == grid_col,
    }
    return members.withColumn("cell", F.explode(cells)).withColumns(roles)


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    fraction = min(_PROBE_FRACTION, _PROBE_TEXTS / max(texts.count(), 1))
    sample = texts.select("text").sample(fraction, seed=0).distinct()
    counts = (
        sample.mapInArrow(partial(_iter_all_signatures, similarity), "signature long")
        .groupBy("signature")
        .count()
    )
    common = (
        counts.filter("count > 1")
        .orderBy(F.desc("count"), "signature")
        .limit(_COMMON_SIGNATURES)
        .toArrow()
    )
    common = np.sort(common["signature"].to_numpy().view(np.uint64))
    schema = StructType.fromDDL(
        "digest binary, n_shingles long, signatures array<long>"
    ).add(texts.schema["key"])
    return texts.mapInArrow(
        partial(_compute_signature_batches, similarity, common), schema
    )


def _assign_tiles(
    signatures: DataFrame, nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign nodes to tiles.

    Near duplicates share many signatures, so signatures in a band with the same smallest node (``leader``) form one tile.
    """
    postings = signatures.select(
        F.col("row_id").alias("node"), F.explode("signatures").alias("signature")
    )
    leaders = postings.groupBy("signature").agg(
        F.min("node").alias("leader"), F.count("*").alias("nodes")
    )
    leaders = scratch.copy(leaders.filter("nodes > 1").drop("nodes"))
    band = F.col("signature").bitwiseAND(2**BAND_BITS - 1).cast("int").alias("band")
    candidate_postings, _ = split_by_bitmap_filter(postings, leaders, "signature")
    members = (
        spread_join(candidate_postings, leaders, "signature")
        .select(band, "leader", "node")
        .distinct()
    )
    members = scratch.copy(members.join(nodes.drop("key"), "node"))
    tiles = members.groupBy(*_TILE_KEYS).agg(
        F.count("*").alias("members"), F.min("n_shingles").alias("smallest")
    )
    tiles = tiles.filter(
        (F.col("members") > 1) & (F.col("smallest") <= F.pow(2, "band"))
    )
    return scratch.copy(
        spread_join(members, tiles, _TILE_KEYS).select(*_TILE_KEYS, "node", "members")
    )


def _iter_all_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = similarity.shingle_sets(batch["text"])
        signatures = [
            similarity.parts(shingles, band)[0]
            for shingles in sets
            for band in similarity.bands(len(shingles))
        ]
        yield pa.record_batch({"signature": to_arrow_hash_lists(signatures).flatten()})


def _compute_signature_batches(
    similarity: SimilarityConfig, common: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = similarity.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "n_shingles": [len(shingles) for shingles in sets],
                "signatures": to_arrow_hash_lists(
                    [similarity.signatures(shingles, common) for shingles in sets]
                ),
                "key": batch["key"],
            }
        )


def _compute_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": to_arrow_hash_lists(similarity.shingle_sets(batch["text"])),
            }
        )
