"""Sets of word shingles, represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tellerline.llm.arrays import (
    GOLDEN_RATIO_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    mix_keys,
)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces a
    single shingle of all its words; a null text, or one without words, produces none.
    """
    word_hashes, word_offsets = _hash_words(texts)
    word_counts = np.diff(word_offsets)
    # Pad each text with trailing zeros so that short texts still fill one shingle.
    padded_starts = word_offsets[:-1] + np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = word_hashes
    combined = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_MULTIPLIER
        combined += padded[shift : shift + len(combined)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mix_keys(combined[concat_ranges(padded_starts, shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)

    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return (
        hashes[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = word_lists.flatten().cast(pa.large_binary())
    encoded = pc.dictionary_encode(words)
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        hashes.take(encoded.indices.to_numpy()[is_word]),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )
