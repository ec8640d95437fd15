"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into pools of bounded size, each a representative sample of lengths, and each pool is
packed by bin completion in one task. Only lengths go through that shuffle; token ids are joined back afterwards.
"""

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.errors import SettingsError
from fieldledger.llm.bin_completion import complete_bins
from fieldledger.llm.documents import unwrap_rows, text_or_empty, wrap_rows
from fieldledger.llm.memory import release_unused_memory, use_small_batches
from fieldledger.llm.tokenizing import TextEncoder
from fieldledger.llm.words import SLICE_BYTES, bounds_to_segment_ids, slice_text_batches
from fieldledger.session import register_pickle_by_value
from fieldledger.workspace import materialize

register_pickle_by_value(__name__)

# Slices are grouped into runs of this size, and each distinct word is encoded once per run.
_RUN_BYTES = 16 * SLICE_BYTES

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PLACEMENT_SCHEMA = "piece_id long, sequence_id long, offset long"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into ``capacity``-token pieces; the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian unsigned 32-bit
    integers. A null or empty text yields one piece containing only ``end_id``. Rows are not deduplicated, and
    other columns are dropped. The tokenizer file is read on the driver and shipped with the tasks.
    """
    tokenize = partial(
        _tokenize_batches,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
        capacity,
    )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    pool_pieces: int = 20_000,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, packing each sequence contiguously from offset 0.

    Only ``length`` is read; a null or a value outside 1 to ``capacity`` raises ``SettingsError``. Every row gets a
    distinct placement, and equal lengths are interchangeable. A pool holds about ``pool_pieces`` pieces, and its
    search stops when the packing is proved optimal or after ``steps_per_piece`` steps per piece.
    """
    length_col = F.col("length").cast("long").alias("length")
    with use_small_batches(pieces_df.sparkSession):
        indexed_df = materialize(
            wrap_rows(pieces_df, length_col).withColumn(
                "piece_id", F.monotonically_increasing_id()
            )
        )
    is_short = F.col("length") < capacity
    valid_count, short_count, total_count = indexed_df.agg(
        F.count_if(F.col("length").between(1, capacity)),
        F.count_if(is_short),
        F.count("*"),
    ).first()
    if valid_count < total_count:
        raise SettingsError(
            f"{total_count - valid_count} pieces do not have a length from 1 to {capacity}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _place(pool, capacity, steps_per_piece * len(pool))

    pool_count = short_count // pool_pieces + 1
    lengths_df = indexed_df.filter(is_short).select(
        "piece_id", "length", F.pmod(F.xxhash64("piece_id"), pool_count).alias("pool")
    )
    # Pools are small but CPU-intensive, so repartition explicitly to stop Spark coalescing them into a few tasks.
    placements_df = (
        lengths_df.repartition(pool_count, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )
    full_length_df = indexed_df.filter(~is_short).withColumns(
        {"sequence_id": F.col("piece_id"), "offset": F.lit(0).cast("long")}
    )
    packed_df = (
        indexed_df.filter(is_short)
        .join(placements_df, "piece_id")
        .unionByName(full_length_df)
    )
    return unwrap_rows(
        packed_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences_df = (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
    )
    return sequences_df.toDF("sequence_id", "ids", "doc_ids", "offsets")


def _tokenize_batches(
    definition: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for run in _runs(slice_text_batches(batches)):
        encoder = encoder or TextEncoder(definition)
        for batch, (token_ids, bounds) in zip(
            run, encoder.encode_slices([batch["text"] for batch in run])
        ):
            yield _split_into_pieces(
                batch["doc_id"], token_ids, bounds, end_id, capacity
            )
        run.clear()
    del encoder
    release_unused_memory()


def _runs(slices: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    run, run_bytes = [], 0
    for batch in slices:
        run.append(batch)
        run_bytes += batch.nbytes
        if run_bytes >= _RUN_BYTES:
            yield run
            run, run_bytes = [], 0
    if run:
        yield run


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    bounds: np.ndarray,
    end_id: int,
    capacity: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, bounds[1:], end_id).astype(
        _TOKEN_ID_DTYPE, copy=False
    )
    bounds = bounds + np.arange(len(bounds))
    doc_lengths = np.diff(bounds)
    piece_bounds = np.cumulative_sum(-(-doc_lengths // capacity), include_initial=True)
    doc_indices = bounds_to_segment_ids(piece_bounds)
    piece_indices = np.arange(len(doc_indices)) - piece_bounds[doc_indices]
    ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
    starts = np.maximum(ends - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(
            _TOKEN_ID_DTYPE.itemsize * np.append(0, bounds[doc_indices] + ends)
        ),
        pa.py_buffer(token_ids),
    ]
    token_bytes = pa.Array.from_buffers(
        pa.large_binary(), len(doc_indices), buffers
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        ends - starts,
        token_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _place(pool: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Pack one pool, giving each sequence the id of its first piece. Sorting keeps task retries deterministic."""
    lengths = pool["length"].to_pylist()
    piece_ids_by_length = defaultdict(list)
    for piece_id, length in sorted(zip(pool["piece_id"].to_pylist(), lengths)):
        piece_ids_by_length[length].append(piece_id)
    placements = []
    for bin_lengths in complete_bins(lengths, capacity, max_steps):
        piece_ids = [piece_ids_by_length[length].pop() for length in bin_lengths]
        placements.extend(
            zip(piece_ids, repeat(piece_ids[0]), accumulate(bin_lengths, initial=0))
        )
    return pa.table(list(zip(*placements)), ["piece_id", "sequence_id", "offset"])
