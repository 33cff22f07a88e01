"""Language identification with support for multilingual documents.

Each language is a distribution over the character n-grams of its words, counted over all training
texts. A document is a mixture: each word comes from one language, with the likelihood of its
n-grams. Expectation-maximisation (EM) estimates the proportions. Greedy forward selection starts
from the best single language and adds the next largest while the log-likelihood gain exceeds a
penalty.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    HASH_COMBINE_MULTIPLIER,
    HASH_MIX_MULTIPLIER,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from panelcast.llm.batches import (
    SLICE_BYTES,
    Texts,
    collect_lists_by_row,
    apply_text_kernel,
    struct_array,
    text_bytes,
)
from panelcast.llm.words import Words, to_code_points

UNDETERMINED = "und"
MIN_SCORE = 0.4

# The model takes 1 MB per language.
MAX_LANGUAGES = 256

# Log-likelihood gain required to add a language: a per-document term plus a per-word term.
PENALTY = 3.0
PENALTY_PER_WORD = 0.03

_MAX_ORDER = 4
_BUCKETS = 1 << 18
_LETTER_BUCKETS = 1 << 16
_EM_ITERATIONS = 8

# Smooth each language with the pooled distribution of all languages and the uniform distribution.
_POOLED_WEIGHT = 0.01
_UNIFORM_WEIGHT = 0.001
_MIN_LOG_RATIO = -30.0

_MIXTURE_SCHEMA = "array<struct<lang: string, share: double>>"
_RESULT_SCHEMA = f"struct<lang: string, score: double, mixture: {_MIXTURE_SCHEMA}>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of n-gram buckets, and a mask of buckets seen in training."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    seen: np.ndarray

    @classmethod
    def fit(cls, docs_df: DataFrame) -> "LanguageModel":
        """Fit the model on the n-gram counts of all (`text`, `lang`) rows.

        Rows with a null language or no letters are ignored, and duplicate rows count each time.
        If no rows remain, the model has no languages.
        """
        labelled_df = docs_df.filter(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"), text_bytes(F.col("text")).alias("text")
        )
        if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"the training rows name more than {MAX_LANGUAGES} languages"
            )
        totals = (
            labelled_df.mapInArrow(
                _count_ngrams, "lang string, bucket bigint, n double"
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = pc.unique(totals["lang"]).sort()
        counts = np.zeros((len(languages), _BUCKETS))
        lang_idx = pc.index_in(totals["lang"], languages).to_numpy()
        counts[lang_idx, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        lang_probs = counts / counts.sum(1, keepdims=True)
        pooled = lang_probs.sum(0) / max(1, len(languages))
        smoothed = lang_probs + _POOLED_WEIGHT * pooled + _UNIFORM_WEIGHT / _BUCKETS
        return cls(
            tuple(languages.to_pylist()),
            np.log(smoothed).astype(np.float32),
            pooled > 0,
        )

    def identify(self, text: Column) -> Column:
        """Return a struct of the full text's primary `lang`, `score` from 0 to 1, and `mixture`.

        `mixture` lists the selected languages with their word shares, in descending order with ties
        broken by name. The score is the product of the primary language's share, its posterior
        probability against the unselected languages, and the fraction of the text's letters seen in
        training. Returns `und` with score 0 if the text is null or has no letters, or if the model
        has no languages.
        """
        max_bytes = min(SLICE_BYTES, 4 * SLICE_BYTES // max(1, len(self.languages)))
        return apply_text_kernel(
            F.when(has_letter(text), text), self._identify, _RESULT_SCHEMA, max_bytes
        )

    def _identify(self, texts: Texts) -> pa.Array:
        shares = np.zeros((len(self.languages), len(texts)))
        primary_lang = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        words = Words.of(texts)
        vocabulary, codes = words.distinct()
        log_likelihoods, n_letters, n_seen = self._word_evidence(vocabulary)

        doc_word_keys = (
            parent_indices(np.diff(words.offsets)) * len(vocabulary) + codes
        )[n_letters[codes] > 0]
        if self.languages and len(doc_word_keys):
            doc_word_keys, counts = np.unique(doc_word_keys, return_counts=True)
            doc_idx, word_idx = np.divmod(doc_word_keys, len(vocabulary))
            offsets = run_offsets(run_start_mask(doc_idx))
            bags = WordBags(
                log_likelihoods.take(word_idx, 1), counts.astype(np.float32), offsets
            )
            scored_docs = doc_idx[offsets[:-1]]
            shares[:, scored_docs], posterior = select_mixture(bags)
            primary_lang[scored_docs] = shares[:, scored_docs].argmax(0)
            seen_fraction = bags.total(n_seen[word_idx]) / bags.total(
                n_letters[word_idx]
            )
            score[scored_docs] = (
                shares[:, scored_docs].max(0) * posterior * seen_fraction
            )

        names = pa.array([*self.languages, UNDETERMINED])
        lang_idx, doc_idx = np.nonzero(shares)
        order = np.argsort(-shares[lang_idx, doc_idx], kind="stable")
        lang_idx = lang_idx[order]
        doc_idx = doc_idx[order]
        components = struct_array(
            lang=names.take(lang_idx), share=shares[lang_idx, doc_idx]
        )
        mixture = collect_lists_by_row(doc_idx, len(texts), components)
        return struct_array(
            lang=names.take(primary_lang), score=score.clip(0, 1), mixture=mixture
        )

    def _word_evidence(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-word log-likelihoods relative to the best, and total and seen letter counts."""
        word_idx, bucket = _hash_ngrams(vocabulary)
        log_likelihoods = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        for row, log_probs in zip(log_likelihoods, self.log_probabilities):
            # Each letter is counted once per n-gram order, so average over the orders.
            row[:] = (
                np.bincount(word_idx, log_probs[bucket], len(vocabulary)) / _MAX_ORDER
            )
        log_likelihoods = np.maximum(
            log_likelihoods - log_likelihoods.max(0, initial=-np.inf), _MIN_LOG_RATIO
        )
        is_unigram = bucket < _LETTER_BUCKETS
        word_idx = word_idx[is_unigram]
        letter = bucket[is_unigram]
        n_letters = np.bincount(word_idx, minlength=len(vocabulary))
        return (
            log_likelihoods,
            n_letters,
            np.bincount(word_idx, self.seen[letter], len(vocabulary)),
        )


@dataclass(frozen=True)
class WordBags:
    """Bag-of-words representations of non-empty documents, stored contiguously.

    `log_likelihoods` has one row per language and one column per word.
    """

    log_likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def total(self, values: np.ndarray | int) -> np.ndarray:
        """Sum per-word values within each document, weighted by word count."""
        return np.add.reduceat(values * self.counts, self.offsets[:-1], axis=-1)

    def only(self, doc_idx: np.ndarray) -> "WordBags":
        sizes = np.diff(self.offsets)[doc_idx]
        word_idx = concat_ranges(self.offsets[doc_idx], sizes)
        return WordBags(
            self.log_likelihoods.take(word_idx, 1),
            self.counts[word_idx],
            lengths_to_offsets(sizes),
        )


def estimate_mixture(
    bags: WordBags, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the `allowed` languages and return each document's shares and log-likelihood."""
    likelihoods = np.exp(bags.log_likelihoods)
    sizes = np.diff(bags.offsets)
    shares = (allowed / allowed.sum(0)).astype(np.float32)
    for _ in range(_EM_ITERATIONS):
        joint = likelihoods * np.repeat(shares, sizes, axis=1)
        expected_counts = bags.total(joint / joint.sum(0))
        shares = expected_counts / expected_counts.sum(0)
    return shares, bags.total(
        np.log((likelihoods * np.repeat(shares, sizes, axis=1)).sum(0))
    )


def select_mixture(bags: WordBags) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's languages; return their shares and the primary one's posterior."""
    monolingual_loglik = bags.total(bags.log_likelihoods).astype(np.float64)
    lang_idx = np.arange(len(monolingual_loglik))[:, None]
    penalty = PENALTY + PENALTY_PER_WORD * bags.total(1)
    full_shares, full_loglik = estimate_mixture(
        bags, np.ones(monolingual_loglik.shape, bool)
    )

    selected = lang_idx == monolingual_loglik.argmax(0)
    shares = selected.astype(np.float64)
    loglik = monolingual_loglik.max(0)
    active_docs = np.arange(len(loglik))
    # The full mixture is an upper bound on any subset's fit, so most documents stop early.
    while len(
        active_docs := active_docs[(full_loglik - loglik > penalty)[active_docs]]
    ):
        candidate = np.where(selected, -1, full_shares)[:, active_docs].argmax(0)
        trial_mask = selected[:, active_docs] | (lang_idx == candidate)
        trial_shares, trial_loglik = estimate_mixture(
            bags.only(active_docs), trial_mask
        )
        improved = trial_loglik - loglik[active_docs] > penalty[active_docs]
        active_docs = active_docs[improved]
        selected[:, active_docs], shares[:, active_docs] = (
            trial_mask[:, improved],
            trial_shares[:, improved],
        )
        loglik[active_docs] = trial_loglik[improved]

    is_primary = lang_idx == shares.argmax(0)
    logits = np.where(selected & ~is_primary, -np.inf, monolingual_loglik)
    weights = np.exp(logits - logits.max(0))
    return shares / shares.sum(0), (weights * is_primary).sum(0) / weights.sum(0)


def has_letter(text: Column) -> Column:
    return text.cast("string").rlike(r"\p{L}")


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (`doc_id`, `lang`, `score`, `mixture`) for each row, based only on its `text`.

    Long texts are not truncated. Null ids and duplicate rows pass through, other columns are
    ignored, and empty input returns no rows. See `LanguageModel.identify` for the output values,
    including tie-breaking and the handling of null and empty texts.
    """
    predictions_df = docs_df.select(
        "doc_id", model.identify(F.col("text")).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows, unchanged, whose text has letters and a language score of at least `min_score`.

    If the model has no languages it cannot score texts, so every row with letters is kept.
    """
    with_letters_df = docs_df.filter(has_letter(F.col("text")))
    if not model.languages:
        return with_letters_df
    return with_letters_df.filter(model.identify(F.col("text"))["score"] >= min_score)


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's word index and hash bucket; orders above 1 include word boundaries."""
    code_points, word_idx = to_code_points(vocabulary)
    is_letter = code_points != 0
    ngram_words = [word_idx[is_letter]]
    buckets = [code_points[is_letter] % np.uint64(_LETTER_BUCKETS)]
    hashes = code_points + HASH_MIX_MULTIPLIER
    is_valid = is_letter[:-1] | is_letter[1:]
    for order in range(2, _MAX_ORDER + 1):
        hashes = hashes[:-1] * HASH_COMBINE_MULTIPLIER + code_points[order - 1 :]
        high_bits = (hashes[is_valid] * HASH_MIX_MULTIPLIER) >> np.uint64(32)
        ngram_words.append(word_idx[: len(is_valid)][is_valid])
        buckets.append(
            _LETTER_BUCKETS
            + (high_bits * (_BUCKETS - _LETTER_BUCKETS) >> np.uint64(32))
        )
        is_valid = is_valid[:-1] & is_letter[order - 1 : -1]
    return np.concatenate(ngram_words), np.concatenate(buckets).view(np.int64)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_BUCKETS))
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for texts in Texts.of(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ).slices():
                vocabulary, codes = Words.of(texts).distinct()
                word_idx, bucket = _hash_ngrams(vocabulary)
                totals[lang.as_py()] += np.bincount(
                    bucket, np.bincount(codes)[word_idx], _BUCKETS
                )
    for lang, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        langs = pa.repeat(lang, len(nonzero_buckets))
        yield pa.record_batch(
            {"lang": langs, "bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
        )
