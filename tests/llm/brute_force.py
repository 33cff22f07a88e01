"""Brute-force reference implementations of the deduplication operators."""

import re

import numpy as np
import xxhash


def component_ids(ids, edges):
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def fingerprint(text, shingle_words=3):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - shingle_words + 1, min(len(tokens), 1)))
    shingles = (b" ".join(tokens[i : i + shingle_words]) for i in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        (left, right)
        for right in range(len(fingerprints))
        for left in range(right)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance
    ]


def simhash_groups(docs):
    fingerprints = [fingerprint(doc["text"]) for doc in docs]
    ids = [doc["doc_id"] for doc in docs]
    return [
        {"doc_id": doc_id, "fingerprint": simhash, "component_id": component_id}
        for doc_id, simhash, component_id in zip(
            ids,
            fingerprints,
            component_ids(ids, find_near_duplicate_pairs(fingerprints)),
        )
    ]


def remove_repeated_spans(texts, window=100):
    """Yield the removed (start, length) spans and the remaining bytes for each text, in order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [
            (match.start(), len(match[0])) for match in re.finditer(b"x+", removal_mask)
        ]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
