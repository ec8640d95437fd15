"""Task-local connected components over bounded subgraphs."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# One million edges at Spark's default Arrow batch size.
BATCHES_PER_SUBGRAPH = 100


def offer_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a candidate root for each endpoint (``a``, ``b``): the lowest-ranked connected node in its subgraph."""
    while subgraph_batches := list(islice(batches, BATCHES_PER_SUBGRAPH)):
        edges = pa.Table.from_batches(subgraph_batches)
        ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
        ranks, first_indices, endpoints = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
        roots = _find_local_roots(endpoints.reshape(2, -1), len(nodes))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "root_rank": ranks[roots]}
        )


def _find_local_roots(edges: np.ndarray, node_count: int) -> np.ndarray:
    roots = np.arange(node_count)
    while ((endpoint_roots := roots[edges])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
