"""Train multiple trees and forests in shared passes, without caching the rows.

A standalone fit caches every row with a sample weight per tree, and a grid search needs many such
fits. Here, one pass per level builds class histograms by node, feature and bin for all models at
once. Nodes with the same sampled rows are deduplicated, and only the smaller of two siblings is
counted; the larger is derived by histogram subtraction.

Binning, bootstrap sampling and splitting follow the rules of `Forecaster.fit`. Random draws are
derived from a row hash, so they do not depend on the partitioning.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.hashing import hash_uniform
from panelcast.models.preparation import FEATURE_BOUND, Preparation
from panelcast.models.settings import ModelSettings
from panelcast.models.trees import Ensemble, Tree, feature_matrix
from panelcast.runtime import materialized

# Sample size for computing bin edges, matching MLlib. The histograms still count all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000

# These limit memory usage per task and never affect results.
MAX_NODES_PER_PASS = 2_048
_BLOCK_ROWS = 50_000
_PACK_ROWS = 100

_DRAW_BITS = 16

# Split conditions from the root to a node: (feature, last bin on the left, whether to go right).
Path = tuple[tuple[int, int, bool], ...]


@dataclass(frozen=True)
class Sample:
    """A Poisson bootstrap sample for one tree. If `rate` is None, every row is used once."""

    rate: float | None = None
    multiplier: int = 1

    @classmethod
    def per_tree(cls, settings: ModelSettings) -> list["Sample"]:
        """Return one sample per tree.

        Forests of the same size share their samples, as standalone fits with the same seed do.
        """
        if settings.kind == "tree":
            return [cls()]
        tree_seeds = np.random.SeedSequence(settings.num_trees).generate_state(
            settings.num_trees, "u8"
        )
        return [
            cls(settings.sample_rate, int(tree_seed) | 1) for tree_seed in tree_seeds
        ]

    def repeats(self, hashes: np.ndarray) -> np.ndarray:
        """Return how many times each row appears in the sample, given the row hashes."""
        if self.rate is None:
            return np.ones(len(hashes), dtype=np.uint8)
        pmf = np.exp(-self.rate) * np.cumprod(
            [1, *(self.rate / np.arange(1, _DRAW_BITS))]
        )
        widths = np.diff(np.rint(pmf.cumsum() * 2**_DRAW_BITS).astype(int), prepend=0)
        inverse_cdf = np.arange(len(widths), dtype=np.uint8).repeat(widths)
        draws = hashes.view(np.uint64) * np.uint64(self.multiplier)
        draws >>= 64 - _DRAW_BITS
        return inverse_cdf.take(draws.view(np.int64))


@dataclass(eq=False)
class _Node:
    """A tree node during training. Holds `histogram[feature][bin][class]` only while active."""

    settings: ModelSettings
    sample: Sample
    path: Path = ()
    class_counts: np.ndarray | None = None
    histogram: np.ndarray | None = None
    gain: float = 0.0
    children: list["_Node"] = field(default_factory=list)

    def split(self) -> None:
        """Create child nodes for the best valid split, if any. Ties go to the first split."""
        settings = self.settings
        self.class_counts = totals = self.histogram[0].sum(axis=0)
        if len(self.path) >= settings.max_depth or np.count_nonzero(totals) < 2:
            return
        left_counts = self.histogram.cumsum(axis=1)
        child_counts = (left_counts, totals - left_counts)
        gains = impurity(totals, settings.impurity)
        for counts in child_counts:
            n_rows = counts.sum(axis=-1)
            gains = gains - n_rows / totals.sum() * impurity(counts, settings.impurity)
            gains[n_rows < max(settings.min_child_rows, 1)] = -np.inf
        best = divmod(int(gains.argmax()), gains.shape[1])
        if gains[best] > 0 and gains[best] >= settings.min_info_gain:
            self.gain = float(gains[best])
            self.children = [
                _Node(
                    settings,
                    self.sample,
                    (*self.path, (*best, is_right)),
                    counts[best].copy(),
                )
                for is_right, counts in zip((False, True), child_counts)
            ]

    def listed(
        self, bin_edges: Sequence[np.ndarray], node_no: int = 0
    ) -> Iterator[dict[str, Any]]:
        """Yield this node and its descendants as model registry records."""
        feature, split_bin, _ = (
            self.children[0].path[-1] if self.children else (-1, -1, False)
        )
        yield {
            "node_no": node_no,
            "left_no": 2 * node_no + 1 if self.children else -1,
            "right_no": 2 * node_no + 2 if self.children else -1,
            "feature_no": feature,
            "threshold": bin_edges[feature][split_bin] if self.children else 0.0,
            "gain": self.gain,
            "class_counts": self.class_counts,
            "leaf_value": 0.0,
            "weight": 1.0,
        }
        for offset, child in enumerate(self.children, start=1):
            yield from child.listed(bin_edges, 2 * node_no + offset)


@dataclass(frozen=True, eq=False)
class _BinnedRows:
    """Training rows encoded as (hash, label, bins) records, with many packed per DataFrame row.

    Parsing, hashing and binning a row costs more than counting it, so it is done once for all
    levels.
    """

    table: DataFrame
    record: np.dtype
    n_bins: int
    n_labels: int

    @classmethod
    @contextmanager
    def of(
        cls, df: DataFrame, preparation: Preparation, bin_edges: Sequence[np.ndarray]
    ) -> Iterator["_BinnedRows"]:
        """Materialize a binned copy of `df` for the duration of the `with` block."""
        features = preparation.features
        target = preparation.target
        cuts = preparation.cuts
        n_labels = preparation.n_labels
        n_bins = 1 + max(map(len, bin_edges))
        index_dtype = np.min_scalar_type(max(n_bins, n_labels))
        record_dtype = np.dtype(
            [
                ("hash", np.int64),
                ("label", index_dtype),
                ("bins", index_dtype, (len(features),)),
            ]
        )

        def pack_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = feature_matrix(batch, [target, *features])
                if np.isnan(values).any():
                    raise ValueError(
                        "the target and the features must not be null or NaN"
                    )
                records = np.empty(len(batch), record_dtype)
                records["hash"] = batch["row_hash"].to_numpy()
                records["label"] = np.searchsorted(cuts, values[0], side="right")
                records["bins"] = np.stack(
                    list(map(np.searchsorted, bin_edges, values[1:]))
                ).T
                chunks = np.split(records, range(_PACK_ROWS, len(records), _PACK_ROWS))
                yield pa.record_batch(
                    {"records": [chunk.tobytes() for chunk in chunks]}
                )

        with materialized(df.mapInArrow(pack_records, "records binary")) as packed_df:
            yield cls(packed_df, record_dtype, n_bins, n_labels)


def with_row_hash(df: DataFrame, seed: int) -> DataFrame:
    """Add the `row_hash` column that determines all random draws.

    Without an id column, duplicate rows get the same hash and are sampled identically.
    """
    hashable_cols = [f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]
    return df.withColumn(
        "row_hash", F.xxhash64(F.lit(f"sample {seed}"), *hashable_cols)
    )


def grow_ensembles(
    train_df: DataFrame,
    configs: Sequence[ModelSettings],
    preparation: Preparation,
    seed: int,
) -> list[Ensemble]:
    """Train one unpruned tree or forest per configuration. `train_df` should be cheap to rescan."""
    for settings in configs:
        if settings.kind == "boosted" or settings.impurity.lower() not in (
            "gini",
            "entropy",
        ):
            raise ValueError(
                f"only Gini or entropy trees and forests grow together: {settings}"
            )
    required_cols = dict.fromkeys(
        ["row_hash", preparation.target, *preparation.features]
    )
    df = with_row_hash(train_df, seed).select(*(f"`{name}`" for name in required_cols))
    roots = {
        cfg: [_Node(cfg, sample) for sample in Sample.per_tree(cfg)] for cfg in configs
    }
    edges_by_max_bins = {
        n: _compute_bin_edges(df, preparation.features, n)
        for n in {cfg.max_bins for cfg in configs}
    }
    for max_bins, bin_edges in edges_by_max_bins.items():
        level = [
            root for cfg in roots if cfg.max_bins == max_bins for root in roots[cfg]
        ]
        with _BinnedRows.of(df, preparation, bin_edges) as binned:
            _populate_histograms(level, binned)
            while level:
                level = _split_level(level, binned)

    def build_trees(settings: ModelSettings) -> tuple[Tree, ...]:
        bin_edges = edges_by_max_bins[settings.max_bins]
        return tuple(
            Tree.from_nodes(list(root.listed(bin_edges))) for root in roots[settings]
        )

    return [
        Ensemble(0, False, np.array(preparation.cuts), build_trees(cfg))
        for cfg in configs
    ]


def _split_level(level: Sequence[_Node], binned: _BinnedRows) -> list[_Node]:
    """Split one level of nodes and return the children that may be split further."""
    for node in level:
        node.split()
    parents = [
        n for n in level if n.children and len(n.path) + 1 < n.settings.max_depth
    ]
    siblings = [
        sorted(p.children, key=lambda child: child.class_counts.sum()) for p in parents
    ]
    _populate_histograms([smaller for smaller, _ in siblings], binned)
    for parent, (smaller, larger) in zip(parents, siblings):
        larger.histogram = parent.histogram - smaller.histogram
    for node in level:
        node.histogram = None
    return [child for parent in parents for child in parent.children]


def impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    if criterion.lower() == "gini":
        return 1 - (probs**2).sum(axis=-1)
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _compute_bin_edges(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Compute each feature's inner edges for at most `max_bins` roughly equal-frequency bins."""
    sample_size = max(BIN_EDGE_SAMPLE_ROWS, max_bins**2)
    sample_df = df.filter(
        hash_uniform(["row_hash"], "borders") < sample_size / max(df.count(), 1)
    )
    matrix = feature_matrix(sample_df.toArrow(), features)

    def compute_edges(values: np.ndarray) -> np.ndarray:
        distinct, counts = np.unique(values, return_counts=True)
        midpoints = (distinct[:-1] + distinct[1:]) / 2
        if len(distinct) <= max_bins:
            return midpoints
        edges = []
        for midpoint, next_rank in zip(midpoints, (counts.cumsum() - counts / 2)[1:]):
            if next_rank > (len(edges) + 1) * len(values) / max_bins:
                edges.append(midpoint)
        return np.array(edges)

    return [
        compute_edges(values) for values in matrix.clip(-FEATURE_BOUND, FEATURE_BOUND)
    ]


def _populate_histograms(nodes: Sequence[_Node], binned: _BinnedRows) -> None:
    """Set each node's histogram, computing it once per distinct (sample, path) key."""
    node_keys = list(dict.fromkeys((node.sample, node.path) for node in nodes))
    histograms = {}
    for start in range(0, len(node_keys), MAX_NODES_PER_PASS):
        batch_keys = node_keys[start : start + MAX_NODES_PER_PASS]
        histograms.update(zip(batch_keys, _compute_histograms(batch_keys, binned)))
    for node in nodes:
        node.histogram = histograms[node.sample, node.path]


def _compute_histograms(
    node_keys: Sequence[tuple[Sample, Path]], binned: _BinnedRows
) -> np.ndarray:
    """Count the sampled rows by node, feature, bin and class in a single pass."""
    record_dtype = binned.record
    n_bins = binned.n_bins
    n_labels = binned.n_labels
    shape = (len(node_keys), *record_dtype["bins"].shape, n_bins * n_labels)
    samples = {sample for sample, _ in node_keys}
    nodes_by_path = defaultdict(list)
    for i, (sample, path) in enumerate(node_keys):
        nodes_by_path[path].append((i, sample))

    def count_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, dtype=np.uint64)
        for block in _iter_blocks(batches, record_dtype):
            bins, hashes = block["bins"].T.copy(), block["hash"].copy()
            cells = (
                bins.astype(np.min_scalar_type(shape[-1])) * n_labels
                + block["label"].copy()
            )
            sample_weights = {sample: sample.repeats(hashes) for sample in samples}
            for path, path_nodes in nodes_by_path.items():
                mask = np.ones(len(block), dtype=bool)
                for feature, split_bin, is_right in path:
                    mask &= (bins[feature] > split_bin) == is_right
                row_indices = np.flatnonzero(mask)
                node_cells = cells.take(row_indices, axis=1).astype(np.intp)
                weights = [
                    sample_weights[sample].take(row_indices) for _, sample in path_nodes
                ]
                for (i, _), sums in zip(
                    path_nodes, _cell_sums(node_cells, weights, shape[-1])
                ):
                    counts[i] += sums
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero, "n_rows": counts.flat[nonzero].astype(np.int64)}
        )

    totals = (
        binned.table.mapInArrow(count_cells, "cell bigint, n_rows bigint")
        .groupBy("cell")
        .agg(F.sum("n_rows").alias("n_rows"))
        .toArrow()
    )
    histograms = np.zeros((*shape[:2], n_bins, n_labels), dtype=np.int64)
    histograms.flat[totals["cell"].to_numpy()] = totals["n_rows"].to_numpy()
    return histograms


def _cell_sums(
    cells: np.ndarray, weights: Sequence[np.ndarray], n_cells: int
) -> Iterator[np.ndarray]:
    """Yield `sums[feature][cell]` for each vector of row weights, given `cells[feature][row]`.

    Several weight vectors are bit-packed into 64-bit integers and summed at once. No sum exceeds
    the total of its weight vector, so no bit field overflows into the next.
    """
    bit_width = max(1, *(int(w.sum()).bit_length() for w in weights))
    for start in range(0, len(weights), 64 // bit_width):
        bit_fields = list(zip(range(0, 65 - bit_width, bit_width), weights[start:]))
        packed_weights = sum(w.astype(np.uint64) << shift for shift, w in bit_fields)
        sums = np.zeros((len(cells), n_cells), dtype=np.uint64)
        for feature_sums, feature_cells in zip(sums, cells):
            np.add.at(feature_sums, feature_cells, packed_weights)
        for shift, _ in bit_fields:
            yield (sums >> shift) & (2**bit_width - 1)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Concatenate packed chunks into blocks, so even a small node has many rows per NumPy call."""
    chunks_per_block = _BLOCK_ROWS // _PACK_ROWS
    for batch in batches:
        for start in range(0, len(batch), chunks_per_block):
            chunks = batch["records"].slice(start, chunks_per_block).to_pylist()
            yield np.frombuffer(b"".join(chunks), record_dtype)
