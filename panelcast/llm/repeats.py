"""Exact substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted by their first `window` bytes only. The groups that remain tied are exactly the
duplicate windows, and all but the first occurrence in each group are removed.

Shuffling every suffix would move a hundred times the corpus size. The leading sort digit is
therefore the window's *anchor* (a minimizer), shared by equal windows and by most adjacent ones:

1. Count the anchors. One that occurs once has no duplicates, so its text is never shuffled.
2. Shuffle each remaining run of windows to its anchor's bucket as a single excerpt, and finish the
   sort there on byte digits. An anchor with many runs is salted across several buckets.
3. The first occurrence of a window in a salted bucket is still unresolved. Repeat the same steps
   for these windows with much longer anchors, and finally with the whole window as the anchor.
   This avoids shuffling windows individually when a phrase is common in many contexts.

Hashes are only used for bucketing. Equality is always checked on the bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    lengths_to_offsets,
    parent_indices_at,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from panelcast.llm.batches import (
    Texts,
    apply_bucket_kernel,
    text_bytes,
    iter_text_batches,
)
from panelcast.llm.suffix_sort import MAX_WINDOW, find_anchor_runs, radix_sort
from panelcast.llm.tables import ROW_KEY, row_key, stored
from panelcast.runtime import scratch_path

WINDOW_BYTES = 100
BUCKET_RUNS = 2_048

_RUNS_PER_BATCH = 2_048
_INITIAL_ANCHOR_BYTES = 32

# A chunk is a whole text, or a range of its unresolved windows starting at byte offset `origin`.
_CHUNK_KEY = [*ROW_KEY, "origin"]
_RUN_SCHEMA = "row_id bigint, row_hash int, origin int, start int"
_REMOVAL_SCHEMA = "struct<spans: array<struct<start: bigint, length: bigint>>, kept: binary, text: string>"
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64()})
_REMOVAL_ARROW_TYPE = pa.struct(
    {"spans": pa.list_(_SPAN_ARROW_TYPE), "kept": pa.binary(), "text": pa.string()}
)


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """Return (`doc_id`, `n_bytes`, `spans`, `kept`) for each (`doc_id`, `text`) row.

    A byte is removed if a `window`-byte substring covering it also occurs earlier, either in a
    document with a smaller id or in the same document. `spans` holds the maximal removed ranges as
    (`start`, `length`) in UTF-8 bytes, and `kept` holds the remaining bytes. Anchors with more than
    `bucket_runs` runs are salted, which does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Duplicate rows count as one document, and
    each gets that document's result. Other columns are ignored, and empty input returns no rows.
    """
    text = text_bytes(F.col("row.text"))
    return _with_span_removals(
        docs.select("doc_id", "text"), window, bucket_runs
    ).select(
        "row.doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.coalesce("cut.spans", F.array()).alias("spans"),
        F.coalesce("cut.kept", text).alias("kept"),
    )


def remove_duplicate_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each document, keeping all columns.

    A character that a span partly covers is also removed, so the text stays valid UTF-8. Documents
    reduced to whitespace are dropped. For modified documents, `n_chars` is updated if the column
    exists. All other rows, including those with null or empty text, are unchanged.
    """
    text = F.col("cut.text")
    row = F.col("row").withField("text", F.coalesce(text, "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.coalesce(F.length(text), "row.n_chars"))
    return (
        _with_span_removals(docs, window, BUCKET_RUNS)
        # Avoid a filter here: predicate pushdown would make Spark evaluate the removal UDF twice.
        .select(F.inline(F.when(text.isNull() | text.rlike(r"\S"), F.array(row))))
    )


def _with_span_removals(docs: DataFrame, window: int, bucket_runs: int) -> DataFrame:
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(
            f"the window must be from 1 to {MAX_WINDOW} bytes, not {window}"
        )
    duplicates = _find_duplicate_runs(docs, window, bucket_runs)
    joined = docs.select(*row_key(), F.struct("*").alias("row")).join(
        duplicates, ROW_KEY, "left"
    )
    return joined.select(
        "row", _remove_spans(F.col("row.text"), F.col("runs"), window).alias("cut")
    )


def _find_duplicate_runs(docs: DataFrame, window: int, bucket_runs: int) -> DataFrame:
    """Return each document's `runs` of windows that also occur earlier in the corpus."""
    # Cap the salt count at sqrt(count); more salts would only enlarge the next pass's buckets.
    salt_count = F.ceil(F.least(F.col("count") / bucket_runs, F.sqrt("count")))
    passes = [
        (min(_INITIAL_ANCHOR_BYTES, max(1, window // 3)), salt_count),
        (window - window // 8, salt_count),
        (window, F.lit(1)),
    ]
    text = text_bytes(F.col("text")).alias("text")
    chunks = docs.select(*row_key(), F.lit(0).alias("origin"), text)
    duplicates = []
    for anchor_bytes, n_salts in passes:
        with scratch_path(docs.sparkSession) as path:
            candidates = _find_candidate_runs(chunks, window, anchor_bytes, n_salts)
            with_text = chunks.join(stored(candidates, f"{path}/suspects"), _CHUNK_KEY)
            runs = _shuffle_and_sort_runs(
                stored(with_text.dropDuplicates(_CHUNK_KEY), f"{path}/all"), window
            )
        duplicates.append(runs.filter("open_text IS NULL"))
        chunks = runs.selectExpr(
            *ROW_KEY, "start AS origin", "open_text AS text"
        ).dropna()
        if chunks.isEmpty():
            break
    return stored(
        reduce(DataFrame.union, duplicates)
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "n_windows"))).alias("runs"))
    )


def _find_candidate_runs(
    chunks: DataFrame, window: int, anchor_bytes: int, n_salts: Column
) -> DataFrame:
    """Return each chunk's `runs` of candidate duplicate windows, with their buckets."""

    def scan_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            chunk_idx, offset, n_windows, anchor = find_anchor_runs(
                texts, window, anchor_bytes
            )
            start = batch["origin"].to_numpy()[chunk_idx] + offset
            columns = {"n_windows": n_windows.astype(np.int32), "anchor": anchor}
            yield pa.record_batch(_run_columns(batch, chunk_idx, start) | columns)

    runs = chunks.mapInArrow(
        scan_anchors, f"{_RUN_SCHEMA}, n_windows int, anchor bigint"
    )
    counts = runs.groupBy("anchor").count().filter("count > 1")
    shared_anchors = stored(counts.select("anchor", n_salts.alias("n_salts")))
    salt = F.pmod(F.xxhash64(*ROW_KEY, "start"), "n_salts")
    run = F.struct(
        "start",
        "n_windows",
        F.xxhash64("anchor", salt).alias("bucket"),
        (F.col("n_salts") > 1).alias("salted"),
    )
    candidates = runs.join(shared_anchors, "anchor")
    return stored(candidates.groupBy(_CHUNK_KEY).agg(F.collect_set(run).alias("runs")))


def _shuffle_and_sort_runs(candidates: DataFrame, window: int) -> DataFrame:
    """Shuffle each run's excerpt to its bucket and sort within each bucket."""

    def extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            chunk_idx = batch["runs"].value_parent_indices().to_numpy()
            start, n_windows, bucket, salted = batch["runs"].flatten().flatten()
            offset = (
                texts.offsets[chunk_idx]
                + start.to_numpy()
                - batch["origin"].to_numpy()[chunk_idx]
            )
            excerpts = texts.excerpts(
                offset, offset + n_windows.to_numpy() + window - 1
            )
            columns = {
                "bucket": bucket,
                "salted": salted,
                "text": pa.array(excerpts, pa.binary()),
            }
            yield pa.record_batch(
                _run_columns(batch, chunk_idx, start.to_numpy()) | columns
            )

    runs = candidates.mapInArrow(
        extract_excerpts, f"{_RUN_SCHEMA}, bucket bigint, salted boolean, text binary"
    )
    kernel = partial(_sort_buckets, window=window)
    output_schema = f"{_RUN_SCHEMA}, n_windows int, open_text binary"
    return stored(apply_bucket_kernel(runs, kernel, output_schema, _RUNS_PER_BATCH))


def _sort_buckets(
    runs: pa.RecordBatch, buckets: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, plus unresolved runs from salted buckets with their text."""
    texts = Texts.of(runs["text"])
    n_windows = np.diff(texts.offsets) - window + 1
    window_offsets = lengths_to_offsets(n_windows)
    starts = runs["start"].to_numpy()
    suffixes = concat_ranges(texts.offsets[:-1], n_windows)
    order, groups = radix_sort(texts.data, suffixes, window_offsets[buckets], window)

    position = concat_ranges((_document_ranks(runs) << 32) + starts, n_windows)[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = position > np.repeat(
        np.minimum.reduceat(position, groups[:-1]), np.diff(groups)
    )

    is_segment_start = run_start_mask(is_duplicate)
    is_segment_start[window_offsets[:-1]] = True
    segments = run_offsets(is_segment_start)
    run_idx = parent_indices_at(window_offsets, segments[:-1])
    emit_mask = (
        is_duplicate[segments[:-1]]
        | runs["salted"].to_numpy(zero_copy_only=False)[run_idx]
    )
    run_idx = run_idx[emit_mask]
    first_window = segments[:-1][emit_mask]
    count = np.diff(segments)[emit_mask]
    is_unresolved = ~is_duplicate[first_window]
    byte_start = suffixes[first_window[is_unresolved]]
    unresolved_text = np.full(len(first_window), None)
    unresolved_text[is_unresolved] = np.array(
        texts.excerpts(byte_start, byte_start + count[is_unresolved] + window - 1),
        dtype=object,
    )
    columns = {
        "n_windows": count.astype(np.int32),
        "open_text": pa.array(unresolved_text, pa.binary()),
    }
    yield pa.record_batch(
        _run_columns(
            runs, run_idx, starts[run_idx] + first_window - window_offsets[run_idx]
        )
        | columns
    )


def _document_ranks(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's dense rank by `ROW_KEY`."""
    ids, hashes = (batch[name].to_numpy() for name in ROW_KEY)
    order = np.lexsort((hashes, ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(ids[order]) | run_start_mask(hashes[order]))
    return ranks


def _run_columns(batch: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray) -> dict:
    return {name: batch[name].take(row_idx) for name in _CHUNK_KEY} | {
        "start": start.astype(np.int32)
    }


def _remove_spans(text: Column, runs: Column, window: int) -> Column:
    """Return the removed spans and the remainder as bytes and valid UTF-8, or null without runs."""

    def remove_from_text(text: bytes, runs: pa.StructArray) -> dict:
        starts, n_windows = (
            field.to_numpy().astype(np.int64) for field in runs.flatten()
        )
        ends = np.maximum.accumulate(starts + n_windows + window - 1)
        has_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.r_[True, has_gap]].tolist(),
            ends[np.r_[has_gap, True]].tolist(),
        )
        remaining = [
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ]
        return {
            "spans": [
                {"start": start, "length": end - start}
                for start, end in zip(starts, ends)
            ],
            "kept": b"".join(remaining),
            "text": "".join(part.decode(errors="ignore") for part in remaining),
        }

    def remove_from_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
        removals = [
            (
                remove_from_text(text.as_py(), doc_runs.values)
                if doc_runs.is_valid
                else None
            )
            for text, doc_runs in zip(texts, runs)
        ]
        return pa.array(removals, _REMOVAL_ARROW_TYPE)

    return F.arrow_udf(remove_from_batch, _REMOVAL_SCHEMA)(
        F.when(runs.isNotNull(), text_bytes(text)), runs
    )
