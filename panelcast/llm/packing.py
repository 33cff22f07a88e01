"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length chunks and one remainder. Chunks
are hash-partitioned into pools of bounded size. Spark sorts each pool by descending chunk length,
and each chunk is assigned to the open sequence with the tightest fit.

Pools are grouped into layers. Each layer takes only a few full-length chunks per document, and all
remainders go to the first. This keeps pools small regardless of document length.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from panelcast.llm.batches import Texts, text_bytes, iter_text_batches
from panelcast.llm.tokenizing import ENCODER_SLICE_BYTES, Encoder

SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 0
POOL_DOCUMENTS = 8_192

_ID_BYTES = 4
_WINDOWS_PER_LAYER = 4

# The layer index occupies the high bits of the 63-bit pool and sequence ids.
_LAYER_BITS = 19

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)


class BestFitPacker:
    """Assigns each chunk in turn to the open sequence with the least free space that fits it.

    Open sequences are tracked at the leaves of a segment tree indexed by free space. Each node
    stores the maximum free space in its subtree, so one root-to-leaf traversal finds the best fit.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_sequences = 0
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._with_room = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk of 1 to `capacity` tokens and return its sequence index and offset."""
        if self._largest[1] < length:
            sequence_idx = self.n_sequences
            free_space = self.capacity
            self.n_sequences += 1
        else:
            free_space = self._tightest(length)
            sequence_idx = self._with_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._with_room[free_space - length].append(sequence_idx)
            self._refresh(free_space - length)
        return sequence_idx, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._n_leaves

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        subtree_max = free_space if self._with_room[free_space] else 0
        while node and self._largest[node] != subtree_max:
            self._largest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._largest[node ^ 1])


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    pool_documents: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Tokenize and pack (`doc_id`, `text`) rows into sequences, returning one row per chunk.

    Each document is encoded as its token ids followed by `end_id`, `doc_tokens` in total. A chunk
    covers `length` tokens from `start`, stored in `ids` as little-endian 32-bit integers. It is
    placed at `offset` in sequence `sequence_id`, whose chunks are contiguous. The result is
    independent of input partitioning; larger pools need slightly less padding.

    Null or empty text is encoded as just `end_id`. Duplicate rows and rows with a null id are
    packed normally. Equal-length chunks are ordered by `doc_id` and `start`. Other columns are
    ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    encoder = Encoder(tokenizer_file)
    n_pools = max(1, ceil(docs_df.count() / pool_documents))
    # Token ids dominate the shuffle size, so use the smallest dtype that holds them.
    shuffle_dtype = np.min_scalar_type(max(encoder.largest_id(), end_id))

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches, ENCODER_SLICE_BYTES):
            ids, offsets = encoder.encode(texts)
            terminated_ids = np.insert(ids.astype(shuffle_dtype), offsets[1:], end_id)
            yield _split_into_chunks(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )

    def pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, packer = None, None
        for batch in batches:
            pools, placements = batch["pool"].to_numpy(), []
            for pool, length in zip(
                pools.tolist(), batch["length"].to_numpy().tolist()
            ):
                if pool != current_pool:
                    current_pool = pool
                    packer = BestFitPacker(capacity)
                placements.append(packer.place(length))
            sequence_idx, offsets = np.array(placements, np.int64).T
            ids = Texts.of(batch["ids"]).data.view(shuffle_dtype).astype("<u4")
            serialized_ids = _as_binary(ids, batch["length"].to_numpy())
            yield (
                batch.set_column(
                    batch.schema.get_field_index("ids"), "ids", serialized_ids
                )
                .drop_columns("pool")
                .append_column("sequence_id", pa.array(sequence_idx * n_pools + pools))
                .append_column("offset", pa.array(offsets))
            )

    text = text_bytes(F.make_valid_utf8("text")).alias("text")
    return (
        docs_df.select(F.col("doc_id").cast("long"), text)
        .mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)
        .withColumn("pool", _assign_pool(capacity, n_pools))
        .repartition("pool")
        .sortWithinPartitions(
            "pool", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(pack_chunks, f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Build training rows of (`sequence_id`, `n_tokens`, `piece_offsets`, `input_ids`).

    A sequence is padded to `capacity`, unless its `n_tokens` is a power of two. `piece_offsets`
    marks the chunk boundaries where attention should reset.
    """

    def concat_and_pad(chunks: pa.Array) -> pa.Array:
        flat = Texts.of(chunks.flatten())
        lengths = (
            np.diff(flat.offsets[lengths_to_offsets(chunks.value_lengths().to_numpy())])
            // _ID_BYTES
        )
        offsets = lengths_to_offsets(
            np.where(np.bitwise_count(lengths) == 1, lengths, capacity)
        )
        ids = np.full(offsets[-1], pad_id, np.int32)
        ids[concat_ranges(offsets[:-1], lengths)] = flat.data.view("<u4")
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.arrow_udf(concat_and_pad, "array<int>")("pieces.ids").alias("input_ids"),
    )


def _assign_pool(capacity: int, n_pools: int) -> Column:
    """Return a chunk's pool id, combining its layer with one of `n_pools` hash buckets."""
    layer = F.expr(
        f"IF(length < {capacity}, 0, start DIV {_WINDOWS_PER_LAYER * capacity})"
    )
    base_pool_id = F.shiftleft(layer % (1 << _LAYER_BITS), 63 - _LAYER_BITS)
    return base_pool_id + F.pmod(F.xxhash64("doc_id", "start", "ids"), n_pools)


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_tokens // capacity)
    doc_idx = parent_indices(n_chunks)
    start = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
    length = np.minimum(capacity, doc_tokens[doc_idx] - start)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "ids": _as_binary(ids, length),
            "doc_tokens": doc_tokens[doc_idx],
        }
    )


def _as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    chunks = Texts(ids.view(np.uint8), lengths_to_offsets(lengths) * ids.itemsize)
    return chunks.to_arrow().cast(pa.binary())
