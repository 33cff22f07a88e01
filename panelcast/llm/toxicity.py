"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

Sentence toxicity is a logistic function of the stems of the sentence's distinct words. Document
toxicity is the noisy-OR of its sentences: one minus the product of their probabilities of being
clean. Training uses only document labels and learns to attribute them to individual sentences.

A per-document *leak* term absorbs labels that no sentence explains. Sentences without a predictive
stem contribute nothing, so length alone does not raise a clean document's score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    HASH_COMBINE_MULTIPLIER,
    HASH_MIX_MULTIPLIER,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from panelcast.llm.batches import (
    Texts,
    collect_lists_by_row,
    apply_text_kernel,
    struct_array,
    text_bytes,
    iter_text_batches,
)
from panelcast.llm.tables import stored
from panelcast.llm.words import Words, to_code_points

MAX_ROWS_PER_CLASS = 10_000
MAX_STEMS = 4_096
OFFENDING_SCORE = 0.5

_SENTENCE_TERMINATORS = b".!?\n"
_MAX_SENTENCE_WORDS = 64
_STEM_LENGTHS = range(3, 13)

# The empty stem matches every word, so its count is the word count.
_EMPTY_STEM = 0

# A candidate stem must be at least this many times as frequent among the words of toxic documents
# as among those of clean documents.
_MIN_LIFT = 3.0

# The first fit selects features, dropping stems that add little signal. The second refits the rest
# with much weaker regularization, so that a single offending word can flag a document.
_SELECTION_PENALTY = 1.5
_FINAL_PENALTY = 0.01

# Noise grows with the square root of the number of toxic examples, so the selection penalty scales
# the same way, up to this many examples.
_SUFFICIENT_EXAMPLES = 225

_INITIAL_WEIGHT = 1.0
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3

# Fixed intercept of the sentence logit; stem weights are added to it.
_BASELINE_LOGIT = -6.0

# Bounds on the leak logit. With few labels, a larger leak would absorb all of the signal.
_LEAK_RANGE = (-12.0, -5.0)

_BAG_SCHEMA = "struct<sentence: array<int>, stem: array<int>>"
_RESULT_SCHEMA = "struct<score: double, offending: array<struct<start: bigint, text: string, score: double>>>"


@dataclass(frozen=True)
class SentenceBags:
    """Documents as sparse bags of sentences. Only sentences containing a model stem are stored.

    `doc` maps each stored sentence to its document. (`sentence`, `stem`) index the stem matches.
    """

    n_docs: int
    doc: np.ndarray
    sentence: np.ndarray
    stem: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return _BASELINE_LOGIT + np.bincount(
            self.sentence, weights[self.stem], len(self.doc)
        )

    def hazards(self, logits: np.ndarray, leak: float) -> tuple[np.ndarray, np.ndarray]:
        """Return -log P(clean) for each stored sentence and for each document."""
        per_sentence = np.logaddexp(0, logits) - np.logaddexp(0, _BASELINE_LOGIT)
        return per_sentence, np.logaddexp(0, leak) + np.bincount(
            self.doc, per_sentence, self.n_docs
        )


def fit_noisy_or(
    bags: SentenceBags,
    toxic: np.ndarray,
    usable: np.ndarray,
    penalty: float,
    clean_weight: float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit non-negative `usable` stem weights and the leak with Adam and an elastic-net penalty."""
    # With zero initial weights all sentences score the same, and the penalty keeps them that way.
    params = np.append(np.where(usable, _INITIAL_WEIGHT, 0), np.mean(_LEAK_RANGE))
    lower = np.append(np.zeros(len(usable)), _LEAK_RANGE[0])
    upper = np.append(np.where(usable, np.inf, 0), _LEAK_RANGE[1])
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(_TRAINING_STEPS):
        weights, leak = params[:-1], params[-1]
        logits = bags.logits(weights)
        _, doc_hazards = bags.hazards(logits, leak)
        doc_grad = np.where(
            toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), clean_weight
        )
        sentence_grad = doc_grad[bags.doc] / (1 + np.exp(-logits))
        stem_grad = np.bincount(bags.stem, sentence_grad[bags.sentence], len(usable))
        grad = np.append(
            stem_grad + penalty * (1 + weights), doc_grad.sum() / (1 + np.exp(-leak))
        )
        moment1 = 0.8 * moment1 + 0.2 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        step_size = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        params = np.clip(
            params - step_size * moment1 / (np.sqrt(moment2) + 1e-9), lower, upper
        )
    return params[:-1], float(params[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model: sorted stem hashes, their sentence-logit weights and the leak logit."""

    stems: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows_per_class: int = MAX_ROWS_PER_CLASS,
        max_stems: int = MAX_STEMS,
        miss_cost: float = 1.0,
    ) -> "ToxicityModel":
        """Train on the full texts in `docs` (`doc_id`, `text`) with `labels` (`doc_id`, `toxic`).

        Up to `max_rows_per_class` documents per class are sampled by id hash and reweighted to the
        original class proportions. Spark selects the `max_stems` most predictive stems in the
        sample and reduces each document to their occurrences; only those are collected to the
        driver for fitting.

        `miss_cost` is the cost of a false negative relative to a false positive. At 1, scores are
        probabilities; at t / (1 - t), a score of t corresponds to a probability of about 0.5.

        Null ids and null labels are dropped. An id is toxic if any of its labels is, and rows are
        deduplicated. Without toxic examples, every score is close to 0.
        """
        if not miss_cost > 0:
            raise ValueError(f"the cost of a miss must be positive, not {miss_cost}")
        doc_labels = stored(
            labels.groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sample = stored(_sample_labelled_docs(docs, doc_labels, max_rows_per_class))
        stems = _select_predictive_stems(sample, max_stems)
        bags, toxic = _collect_bags(sample, stems)
        w_toxic, w_clean = (
            max(1, n / max_rows_per_class) for n in _count_by_class(doc_labels)
        )
        fit = partial(
            fit_noisy_or, bags, toxic, clean_weight=w_clean / w_toxic / miss_cost
        )
        penalty = _SELECTION_PENALTY * sqrt(min(1, toxic.sum() / _SUFFICIENT_EXAMPLES))
        weights, _ = fit(np.ones(len(stems), bool), penalty)
        weights, leak = fit(weights > 0, _FINAL_PENALTY)
        leak = leak if toxic.any() else _LEAK_RANGE[0]
        return cls(stems[weights > 0], weights[weights > 0], leak)

    def assess(self, text: Column) -> Column:
        """Return a struct with the full text's `score` (0 to 1) and its `offending` sentences.

        Offending sentences score at least 0.5 individually; `start` is their UTF-8 byte offset.
        Sentences end at `.`, `!`, `?`, a newline or the 64th word. Null and empty texts get the
        model's minimum score, as do clean texts of any length.
        """
        return apply_text_kernel(
            text, partial(_score_texts, **vars(self)), _RESULT_SCHEMA
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (`doc_id`, `score`, `offending`) for each row, based only on its `text`.

    Identical texts get identical scores. Null ids and duplicate rows are preserved, other columns
    are ignored, and empty input produces no rows. See `ToxicityModel.assess` for the output values,
    including those for null, empty and very long texts.
    """
    scored = docs.select("doc_id", model.assess(F.col("text")).alias("found"))
    return scored.select("doc_id", "found.*")


def _score_texts(
    texts: Texts, stems: np.ndarray, weights: np.ndarray, leak: float
) -> pa.Array:
    bags, starts, ends = _build_bags(texts, stems)
    sentence_scores, doc_scores = (
        -np.expm1(-h) for h in bags.hazards(bags.logits(weights), leak)
    )
    is_offending = sentence_scores >= OFFENDING_SCORE
    excerpts = texts.excerpts(starts[is_offending], ends[is_offending])
    sentences = struct_array(
        start=(starts - texts.offsets[bags.doc])[is_offending],
        text=pa.array(
            [excerpt.decode(errors="replace") for excerpt in excerpts], pa.string()
        ),
        score=sentence_scores[is_offending],
    )
    offending = collect_lists_by_row(bags.doc[is_offending], len(texts), sentences)
    return struct_array(score=doc_scores, offending=offending)


def _count_by_class(labelled: DataFrame) -> tuple[int, int]:
    return labelled.selectExpr("count_if(toxic)", "count_if(NOT toxic)").first()


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int
) -> DataFrame:
    toxic, clean = (
        labels.filter(condition)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    return (
        docs.select("doc_id", text_bytes(F.col("text")).alias("text"))
        .join(F.broadcast(toxic.union(clean)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _select_predictive_stems(sample: DataFrame, max_stems: int) -> np.ndarray:
    """Select the stems most overrepresented in toxic documents, ranked by likelihood ratio.

    Expected counts are normalized by word count, so long toxic documents do not bias the ranking.
    """
    counts = stored(
        sample.mapInArrow(_count_stems, "stem bigint, toxic double, clean double")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic > 1")
    )
    n_words = counts.filter(F.col("stem") == _EMPTY_STEM).first()
    if n_words is None:
        return np.zeros(0, np.int64)
    expected = (F.col("clean") + 0.5) * (n_words.toxic / (n_words.clean + 1))
    llr = F.col("toxic") * (F.log(F.col("toxic") / expected) - 1) + expected
    ranked = counts.filter(F.col("toxic") >= _MIN_LIFT * expected).orderBy(
        llr.desc(), "stem"
    )
    return np.sort(np.array([row.stem for row in ranked.take(max_stems)], np.int64))


def _count_stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield toxic and clean stem counts per batch, counting each word once per document."""
    for batch, texts in iter_text_batches(batches):
        words = Words.of(texts)
        vocabulary, codes = words.distinct()
        word_idx, hashes = _hash_stems(vocabulary)
        word_idx = np.append(word_idx, np.arange(len(vocabulary)))
        hashes = np.append(hashes, np.full(len(vocabulary), _EMPTY_STEM))
        stems, stem_idx = np.unique(hashes, return_inverse=True)
        doc_idx, stem_idx = _stem_occurrences(words.offsets, codes, word_idx, stem_idx)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
        toxic, clean = (
            np.bincount(stem_idx, mask).astype(float) for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"stem": stems, "toxic": toxic, "clean": clean})


def _collect_bags(
    sample: DataFrame, stems: np.ndarray
) -> tuple[SentenceBags, np.ndarray]:
    def featurize(texts: Texts) -> pa.Array:
        bags, _, _ = _build_bags(texts, stems)
        sentence_idx, stem_idx = (
            collect_lists_by_row(
                bags.doc[bags.sentence], len(texts), pa.array(values, pa.int32())
            )
            for values in (bags.sentence, bags.stem)
        )
        return struct_array(sentence=sentence_idx, stem=stem_idx)

    featurized = sample.withColumn(
        "bag", apply_text_kernel(F.col("text"), featurize, _BAG_SCHEMA)
    )
    table = featurized.select("doc_id", "toxic", "bag.*").toArrow().sort_by("doc_id")
    sentence_idx, stem_idx = (
        table[name].combine_chunks() for name in ("sentence", "stem")
    )
    doc_idx = parent_indices(sentence_idx.value_lengths().to_numpy())
    is_start = run_start_mask(doc_idx) | run_start_mask(
        sentence_idx.flatten().to_numpy()
    )
    bags = SentenceBags(
        len(table),
        doc_idx[is_start],
        np.cumsum(is_start) - 1,
        stem_idx.flatten().to_numpy(),
    )
    return bags, table["toxic"].to_numpy()


def _build_bags(
    texts: Texts, stems: np.ndarray
) -> tuple[SentenceBags, np.ndarray, np.ndarray]:
    """Return a batch's sentence bags and the start and end byte offsets of each stored sentence."""
    words = Words.of(texts)
    offsets = _sentence_offsets(texts, words)
    vocabulary, codes = words.distinct()
    word_idx, hashes = _hash_stems(vocabulary)
    stem_idx = np.searchsorted(stems, hashes)
    matched = np.append(stems, 0)[stem_idx] == hashes
    sentence_idx, stem_idx = _stem_occurrences(
        offsets, codes, word_idx[matched], stem_idx[matched]
    )
    is_start = run_start_mask(sentence_idx)
    first_word = offsets[sentence_idx[is_start]]
    last_word = offsets[sentence_idx[is_start] + 1] - 1
    bags = SentenceBags(
        len(texts),
        parent_indices_at(words.offsets, first_word),
        np.cumsum(is_start) - 1,
        stem_idx,
    )
    return bags, words.starts[first_word], words.ends[last_word]


def _sentence_offsets(texts: Texts, words: Words) -> np.ndarray:
    terminator_idx = np.flatnonzero(
        np.logical_or.reduce([texts.data == b for b in _SENTENCE_TERMINATORS])
    )
    is_start = np.zeros(len(words.starts) + 1, bool)
    is_start[words.offsets] = is_start[
        np.searchsorted(words.starts, terminator_idx)
    ] = True
    offsets = run_offsets(is_start[:-1])
    for sentence_idx in np.flatnonzero(np.diff(offsets) > _MAX_SENTENCE_WORDS):
        is_start[
            offsets[sentence_idx] : offsets[sentence_idx + 1] : _MAX_SENTENCE_WORDS
        ] = True
    return run_offsets(is_start[:-1])


def _hash_stems(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each stem, i.e. each prefix of a run of letters.

    A complete run hashes differently from the same letters as a prefix of a longer run.
    """
    code_points, word_idx = to_code_points(vocabulary)
    positions = np.flatnonzero((code_points[:-1] == 0) & (code_points[1:] != 0))
    hashes = np.full(len(positions), HASH_MIX_MULTIPLIER)
    word_indices, stem_hashes = [], []
    for length in range(1, _STEM_LENGTHS.stop):
        hashes = (hashes + code_points[positions + length]) * HASH_COMBINE_MULTIPLIER
        has_next = code_points[positions + length + 1] != 0
        if length in _STEM_LENGTHS:
            word_indices.append(word_idx[positions])
            stem_hashes.append(hashes + has_next)
        positions = positions[has_next]
        hashes = hashes[has_next]
    return np.concatenate(word_indices), np.concatenate(stem_hashes).view(np.int64)


def _stem_occurrences(
    offsets: np.ndarray, codes: np.ndarray, word_idx: np.ndarray, stem_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map vocabulary (word, stem) pairs to (segment, stem) pairs, deduplicating words per segment.

    Segments are documents or sentences, delimited by `offsets` into the word `codes`.
    """
    n_stems = np.bincount(word_idx, minlength=codes.max(initial=0) + 1)
    positions = np.flatnonzero(n_stems[codes])
    pairs = np.sort((parent_indices_at(offsets, positions) << 32) | codes[positions])
    segment_idx, code = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
    stems_by_word = stem_idx[np.argsort(word_idx, kind="stable")]
    return (
        np.repeat(segment_idx, n_stems[code]),
        stems_by_word[concat_ranges(lengths_to_offsets(n_stems)[code], n_stems[code])],
    )
