"""Split batches of texts into words and convert their vocabulary to code points."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import lengths_to_offsets
from panelcast.llm.batches import Texts

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to 0.
_CASE_FOLD_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0 for b in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """Words as runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    `starts` and `ends` are byte offsets into the batch. The words of text i are
    `values[offsets[i]:offsets[i + 1]]`.
    """

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        folded = texts.data.tobytes().translate(_CASE_FOLD_TABLE)
        in_word = np.frombuffer(b"\0" + folded + b"\0", np.uint8) != 0
        is_edge = in_word[:-1] != in_word[1:]
        is_edge[texts.offsets] = True
        starts = np.flatnonzero(is_edge & in_word[1:])
        ends = np.flatnonzero(is_edge & in_word[:-1])
        packed = np.frombuffer(folded.translate(None, b"\0"), np.uint8)
        values = Texts(packed, lengths_to_offsets(ends - starts)).to_arrow()
        return cls(values, starts, ends, np.searchsorted(starts, texts.offsets))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def to_code_points(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words as a flat array of lowercase code points, plus the word index of each.

    Words are delimited by 0 on both sides. Characters other than letters and marks also map to 0.
    """
    joined = b" ".join([b"", *vocabulary.to_numpy(zero_copy_only=False), b""])
    code_points = np.frombuffer(
        joined.decode(errors="replace").encode("utf-32-le"), np.int32
    )
    fold_table = np.zeros(code_points.max() + 1, np.uint64)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            fold_table[code_point] = ord(chr(code_point).lower()[0])
    return fold_table[code_points], np.cumsum(code_points == ord(" ")) - 1
