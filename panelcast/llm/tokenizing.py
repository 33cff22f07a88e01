"""Token ids of whole texts, from a `tokenizers` definition file."""

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from panelcast.llm.arrays import lengths_to_offsets, concat_ranges
from panelcast.llm.batches import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODER_SLICE_BYTES = 1 << 22

_MAX_CACHE_BYTES = 1 << 24
_UNCACHED_BYTES_PER_BATCH = 1 << 16
_WORDS_PER_STRING = 64

# The first bytes of ASCII letters and digits, and of the UTF-8 blocks that hold no white space.
_IS_WORD_START_BYTE = np.array(
    [
        bytes([b]).isalnum() or (b > 0xC2 and b not in (0xE1, 0xE2, 0xE3))
        for b in range(256)
    ]
)


def default_tokenizer_path() -> str:
    """The byte-level BPE file in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level BPE never merges across the start of a word, so texts are cut there and each task
    encodes a distinct word only once. Other tokenizers get whole texts. The file is read where the
    job is submitted and travels with the tasks. Texts must be valid UTF-8.
    """

    def __init__(self, tokenizer_file: str | None = None):
        self._definition = Path(tokenizer_file or default_tokenizer_path()).read_text(
            "utf-8"
        )
        self._by_word = _splits_on_word_boundaries(json.loads(self._definition))
        self._tokenizer = self._token_bytes = None
        self._forget()

    def largest_id(self) -> int:
        return max(Tokenizer.from_str(self._definition).get_vocab().values())

    def lengths(self, texts: Texts) -> np.ndarray:
        """The number of ids of each text."""
        words, offsets = self._look_up(texts)
        return np.diff(lengths_to_offsets(self._lengths[words])[offsets])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, and the offsets of the texts among them."""
        words, offsets = self._look_up(texts)
        lengths = self._lengths[words]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[words], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[offsets]

    def _load(self) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary spells each byte as one character.
        tokens = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount([*tokens.values()], [*map(len, tokens)]).astype(
            np.int64
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, "<u4")

    def _look_up(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number among the known words, and the offsets of the texts' words."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cuts = texts.offsets
        if self._by_word:
            is_cut = _split_point_mask(texts.data)
            is_cut[texts.offsets] = True
            cuts = np.flatnonzero(is_cut)
        n_known = len(self._known)
        words = pa.concat_arrays([self._known, Texts(texts.data, cuts).to_arrow()])
        encoded = words.dictionary_encode()
        self._known = encoded.dictionary
        self._learn(self._known[n_known:])
        return encoded.indices[n_known:].to_numpy(), np.searchsorted(
            cuts, texts.offsets
        )

    def _learn(self, words: pa.Array) -> None:
        if self._tokenizer is None:
            self._load()
        encode = self._encode_words if self._by_word else self._encode_strings
        found = map(encode, Texts.of(words).slices(_UNCACHED_BYTES_PER_BATCH))
        self._ids, self._lengths = map(
            np.concatenate, zip((self._ids, self._lengths), *found)
        )

    def _encode_strings(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode() for text in texts]
        ids = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_words(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """A string costs more than a word, so words stay joined wherever a text could be cut."""
        apart = ~_split_point_mask(words.data)[words.offsets]
        apart[:-1] |= np.diff(words.offsets) == 1
        apart[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_strings(Texts(words.data, words.offsets[apart]))
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets)
        )


def _splits_on_word_boundaries(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and "merges" in model
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(
            re.fullmatch("<[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", ())
        )
    )


def _split_point_mask(data: np.ndarray) -> np.ndarray:
    """True before each blank that ends a visible character and each space that opens a word."""
    inner = data[1:-1]
    blanks = np.flatnonzero((inner == ord(" ")) | (inner == ord("\n"))) + 1
    before = data[blanks - 1]
    ends_a_word = (before > ord(" ")) & (before <= ord("~"))
    opens_a_word = (data[blanks] == ord(" ")) & _IS_WORD_START_BYTE[data[blanks + 1]]
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[blanks] = ends_a_word | opens_a_word
    return is_cut
