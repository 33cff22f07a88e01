"""Licence scanning with a positional inverted index of the rare words in licence notices.

Each notice is indexed by its words with the highest inverse document frequency (IDF), along with
their positions. Only those words are looked up from a document. Each hit implies a candidate start
position; where two hits agree, the notice is aligned with the text and its key phrases are verified.

Each notice indexes two more words than a match is allowed to miss. Every match therefore has two
aligned hits, and word frequencies affect the cost of a scan but never its results.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    concat_ranges,
)
from panelcast.llm.batches import (
    Texts,
    collect_lists_by_row,
    apply_text_kernel,
    struct_array,
    text_bytes,
    iter_text_batches,
)
from panelcast.llm.license_notices import BASE_PHRASES, NOTICES
from panelcast.llm.words import Words

MIN_COVERAGE = 0.7
BASE_PHRASE_SCORE = 0.5

# Maximum distance, in words, between a key phrase and its expected position in the notice.
_PHRASE_SLACK = 2
_MIN_ALIGNED_HITS = 2
_OOV_CODE = -1

_MATCHES_SCHEMA = (
    "array<struct<start: bigint, length: bigint, label: string, score: double>>"
)
_SCAN_SCHEMA = (
    f"struct<n_words: bigint, phrases: {_MATCHES_SCHEMA}, notices: {_MATCHES_SCHEMA}>"
)


def scan_licenses(
    docs_df: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan the full text of each (`doc_id`, `text`) row for licence phrases and notices.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared case-insensitively
    for A-Z; `n_words` counts them. `phrases` lists every base phrase match. `notices` lists every
    match with at least `min_coverage` of a notice's words and all its [key phrases]. A match is
    (zero-based `start` word, `length`, `label`, `score`), and a notice's score is its coverage.
    `labels` holds the sorted distinct labels of both lists, and `score` their maximum score or 0.

    Null text is treated as empty, long texts are not truncated, and tied or overlapping matches are
    all returned. Null ids and duplicate rows pass through, other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError(
            f"the coverage must be above 0 and at most 1, not {min_coverage}"
        )
    templates = [(label, text) for label, texts in notices.items() for text in texts]
    vocabulary = pc.unique(
        _tokenize(" ".join([*base_phrases, *(text for _, text in templates)]))
    )
    parsed_notices = [
        _Notice.parse(label, text, vocabulary, min_coverage)
        for label, text in templates
    ]
    index = _Index.build(parsed_notices, _compute_idf(docs_df, vocabulary))
    phrases = [
        (label, _encode_words(_tokenize(text), vocabulary))
        for text, label in base_phrases.items()
    ]

    def scan_batch(texts: Texts) -> pa.Array:
        encoded = _CodedTexts.of(texts, vocabulary)
        phrase_matches = [
            _Matches(label, len(words), *encoded.places(words), BASE_PHRASE_SCORE)
            for label, words in phrases
        ]
        return struct_array(
            n_words=np.diff(encoded.offsets),
            phrases=encoded.listed(phrase_matches),
            notices=encoded.listed(list(index.matches(encoded))),
        )

    def get_distinct_labels(matches: Column) -> Column:
        return F.sort_array(F.array_distinct(matches["label"]))

    all_matches = F.concat("found.phrases", "found.notices")
    return docs_df.select(
        "doc_id",
        apply_text_kernel(F.col("text"), scan_batch, _SCAN_SCHEMA).alias("found"),
    ).select(
        "doc_id",
        "found.*",
        get_distinct_labels(F.col("found.phrases")).alias("base_labels"),
        get_distinct_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["score"]), F.lit(0.0)).alias("score"),
    )


class _Matches(NamedTuple):
    """Matches of one phrase or notice in a batch, as `text` indices and `start` word positions."""

    label: str
    length: int
    text: np.ndarray
    start: np.ndarray
    score: np.ndarray | float


@dataclass(frozen=True)
class _CodedTexts:
    """A text batch encoded with the licence vocabulary, plus its in-vocabulary word positions."""

    codes: np.ndarray
    offsets: np.ndarray
    known_at: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, texts: Texts, vocabulary: pa.Array) -> "_CodedTexts":
        words = Words.of(texts)
        codes = _encode_words(words.values, vocabulary)
        in_vocab_positions = np.flatnonzero(codes != _OOV_CODE)
        return cls(codes, words.offsets, in_vocab_positions, codes[in_vocab_positions])

    def n_matching(
        self, doc_idx: np.ndarray, starts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Count the matching positions when `words` is aligned at each start in its document."""
        doc_start = self.offsets[doc_idx]
        doc_end = self.offsets[doc_idx + 1]
        counts = np.zeros(len(starts), np.int64)
        for offset, word in enumerate(words):
            pos = starts + offset
            counts += (
                (doc_start <= pos)
                & (pos < doc_end)
                & (self.codes.take(pos, mode="clip") == word)
            )
        return counts

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and start position of every exact match of `words`."""
        starts = self.known_at[self.known == words[0]]
        doc_idx = parent_indices_at(self.offsets, starts)
        is_exact = self.n_matching(doc_idx, starts, words) == len(words)
        return doc_idx[is_exact], starts[is_exact]

    def listed(self, matches: Sequence[_Matches]) -> pa.Array:
        """Group matches by document, sorted by start and clipped to the document's bounds."""
        empty = np.zeros(0, np.int64)
        labels, lengths, doc_idx_arrays, start_arrays, scores = zip(
            _Matches("", 0, empty, empty, 0.0), *matches
        )
        sizes = list(map(len, doc_idx_arrays))
        doc_idx = np.concatenate(doc_idx_arrays)
        starts = np.concatenate(start_arrays)
        pattern_idx = parent_indices(sizes)
        clipped_starts = np.maximum(starts, self.offsets[doc_idx])
        records = struct_array(
            start=clipped_starts - self.offsets[doc_idx],
            length=np.minimum(
                starts + np.array(lengths)[pattern_idx], self.offsets[doc_idx + 1]
            )
            - clipped_starts,
            label=pa.array(labels).take(pattern_idx),
            score=np.concatenate(list(map(np.broadcast_to, scores, sizes))),
        )
        order = np.argsort(clipped_starts, kind="stable")
        return collect_lists_by_row(
            doc_idx[order], len(self.offsets) - 1, records.take(order)
        )


@dataclass(frozen=True)
class _Notice:
    label: str
    words: np.ndarray
    n_required: int
    key_phrases: tuple[slice, ...]

    @classmethod
    def parse(
        cls, label: str, text: str, vocabulary: pa.Array, min_coverage: float
    ) -> "_Notice":
        words = _encode_words(_tokenize(text), vocabulary)
        if len(words) < _MIN_ALIGNED_HITS:
            raise ValueError(
                f"a notice needs at least {_MIN_ALIGNED_HITS} words: {text!r}"
            )
        boundaries = lengths_to_offsets(
            [len(_tokenize(part)) for part in re.split(r"[\[\]]", text)]
        )
        key_phrases = tuple(map(slice, boundaries[1:-1:2], boundaries[2::2]))
        return cls(
            label,
            words,
            max(_MIN_ALIGNED_HITS, ceil(min_coverage * len(words))),
            key_phrases,
        )

    def verify(
        self, encoded: _CodedTexts, doc_idx: np.ndarray, starts: np.ndarray
    ) -> _Matches:
        n_matching = encoded.n_matching(doc_idx, starts, self.words)
        is_match = n_matching >= self.n_required
        shifts = np.arange(-_PHRASE_SLACK, _PHRASE_SLACK + 1)
        for phrase in self.key_phrases if is_match.any() else ():
            words = self.words[phrase]
            phrase_starts = (starts[:, None] + phrase.start + shifts).ravel()
            is_exact = encoded.n_matching(
                np.repeat(doc_idx, len(shifts)), phrase_starts, words
            ) == len(words)
            is_match &= is_exact.reshape(-1, len(shifts)).any(1)
        length = len(self.words)
        return _Matches(
            self.label,
            length,
            doc_idx[is_match],
            starts[is_match],
            n_matching[is_match] / length,
        )


@dataclass(frozen=True)
class _Index:
    """Inverted index from licence word to (`notice`, `position`) postings at `offsets[word]`."""

    notices: Sequence[_Notice]
    offsets: np.ndarray
    notice: np.ndarray
    position: np.ndarray

    @classmethod
    def build(cls, notices: Sequence[_Notice], idf: np.ndarray) -> "_Index":
        postings = []
        for notice_id, notice in enumerate(notices):
            n_indexed = len(notice.words) - notice.n_required + _MIN_ALIGNED_HITS
            rarest_positions = np.argsort(-idf[notice.words], kind="stable")[:n_indexed]
            postings += [
                (notice.words[position], notice_id, position)
                for position in rarest_positions
            ]
        word, notice, position = np.array(sorted(postings), np.int64).reshape(-1, 3).T
        return cls(
            notices,
            lengths_to_offsets(np.bincount(word, minlength=len(idf))),
            notice,
            position,
        )

    def matches(self, encoded: _CodedTexts) -> Iterator[_Matches]:
        n_postings = np.diff(self.offsets)[encoded.known]
        hit_pos = np.repeat(encoded.known_at, n_postings)
        posting_idx = concat_ranges(self.offsets[encoded.known], n_postings)
        hits = [
            self.notice[posting_idx],
            parent_indices_at(encoded.offsets, hit_pos),
            hit_pos - self.position[posting_idx],
        ]
        candidates, n_hits = np.unique(
            np.column_stack(hits), axis=0, return_counts=True
        )
        notice_ids, doc_idx, starts = candidates[n_hits >= _MIN_ALIGNED_HITS].T
        for notice_id in np.unique(notice_ids):
            mask = notice_ids == notice_id
            yield self.notices[notice_id].verify(encoded, doc_idx[mask], starts[mask])


def _compute_idf(docs_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the inverse document frequency of each licence word over all documents."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_docs = np.zeros(len(vocabulary), np.int64)
        for _, texts in iter_text_batches(batches):
            encoded = _CodedTexts.of(texts, vocabulary)
            doc_word_keys = (
                parent_indices_at(encoded.offsets, encoded.known_at) * len(vocabulary)
                + encoded.known
            )
            n_docs += np.bincount(
                np.unique(doc_word_keys) % len(vocabulary), minlength=len(vocabulary)
            )
        yield pa.record_batch({"word": np.arange(len(vocabulary)), "n_docs": n_docs})

    texts_df = docs_df.select(text_bytes(F.col("text")).alias("text"))
    totals_df = (
        texts_df.mapInArrow(count_doc_frequencies, "word bigint, n_docs bigint")
        .groupBy("word")
        .sum("n_docs")
    )
    frequencies = np.zeros(len(vocabulary))
    for word, n_docs in totals_df.collect():
        frequencies[word] = n_docs
    return np.log((docs_df.count() + 1) / (frequencies + 1))


def _tokenize(text: str) -> pa.Array:
    return Words.of(Texts.of(pa.array([text.encode()]))).values


def _encode_words(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary).fill_null(_OOV_CODE).to_numpy()
