"""Split texts into passages and extract language-independent structural features."""

import string

import numpy as np
import pyarrow as pa

from tellerline.llm.arrays import (
    GOLDEN_RATIO_MULTIPLIER,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix_keys,
)

PASSAGE_BYTES = 320

# Character classes, numbered from 1. Lower-case letters and all non-ASCII bytes fall into the default class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\v\f\r",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTH_BOUNDS = np.array([1, 2, 3, 5, 8, 12, 20])
_NUM_WORD_LENGTH_BINS = len(_WORD_LENGTH_BOUNDS) + 1
_POSITION_BITS = np.uint64(28)

NUM_FEATURES = _NUM_CHAR_CLASSES**2 + _NUM_WORD_LENGTH_BINS + 5


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``NUM_FEATURES`` values per passage, and the row offsets of each text.

    Texts are split evenly into passages of at most ``PASSAGE_BYTES``; a null or empty text yields one empty passage.
    Features cover the frequencies of character-class bigrams and word-length bins; the fractions of words that repeat
    the previous word, a word in the passage or a trigram in the text; and the passage and text lengths.
    """
    data, offsets = flatten_bytes(texts)
    text_lengths = np.diff(offsets)
    passage_counts = np.maximum(-(-text_lengths // PASSAGE_BYTES), 1)
    text_ids = np.arange(len(text_lengths)).repeat(passage_counts)
    starts = (
        offsets[text_ids]
        + concat_ranges(np.zeros_like(passage_counts), passage_counts)
        * text_lengths[text_ids]
        // passage_counts[text_ids]
    )
    passage_lengths = np.diff(np.append(starts, len(data)))
    passage_ids = np.arange(len(starts)).repeat(passage_lengths)

    char_classes = np.frombuffer(
        data.tobytes().translate(_CHAR_CLASS_BY_BYTE), np.uint8
    )
    prev_classes = np.roll(char_classes, 1)
    prev_classes[offsets[:-1][text_lengths > 0]] = _CHAR_CLASS_BY_BYTE[ord("\n")]
    bigram_freqs = _compute_category_frequencies(
        passage_ids,
        prev_classes * np.uint8(_NUM_CHAR_CLASSES) + char_classes,
        len(starts),
        _NUM_CHAR_CLASSES**2,
    )

    word_starts, word_lengths, word_hashes = _words(data, offsets)
    passage_ids = passage_ids[word_starts]
    first_word = word_starts.searchsorted(offsets)[text_ids[passage_ids]]
    lag1_hashes, lag2_hashes = (
        np.roll(word_hashes, lag) * (np.arange(len(word_hashes)) - first_word >= lag)
        for lag in (1, 2)
    )
    trigram_hashes = (
        lag2_hashes * GOLDEN_RATIO_MULTIPLIER + lag1_hashes
    ) * GOLDEN_RATIO_MULTIPLIER + word_hashes
    repeat_masks = (
        word_hashes == lag1_hashes,
        _is_duplicate(word_hashes, passage_ids),
        _is_duplicate(trigram_hashes, text_ids[passage_ids]),
    )
    columns = [
        np.sqrt(bigram_freqs),
        np.sqrt(
            _compute_category_frequencies(
                passage_ids,
                _WORD_LENGTH_BOUNDS.searchsorted(word_lengths),
                len(starts),
                _NUM_WORD_LENGTH_BINS,
            )
        ),
        *(
            _compute_category_frequencies(passage_ids, mask, len(starts), 2)[:, 1]
            for mask in repeat_masks
        ),
        np.log1p(passage_lengths) / np.log(PASSAGE_BYTES),
        np.log1p(text_lengths[text_ids]) / np.log(PASSAGE_BYTES**2),
    ]
    return np.column_stack(columns), lengths_to_offsets(passage_counts)


def _compute_category_frequencies(
    passage_ids: np.ndarray,
    category_ids: np.ndarray,
    num_passages: int,
    num_categories: int,
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * num_categories + category_ids,
        minlength=num_passages * num_categories,
    ).reshape(num_passages, num_categories)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start offset, length and hash. The hash covers the length and the first eight bytes."""
    is_word_byte = data > ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = (is_word_byte > continues_word[:-1]).nonzero()[0]
    lengths = (is_word_byte > continues_word[1:]).nonzero()[0] + 1 - starts
    prefixes = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=1)[
        starts
    ]
    prefixes <<= (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    return starts, lengths, mix_keys(prefixes + lengths.astype(np.uint64))


def _is_duplicate(keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose key already occurred earlier in the same group."""
    sorted_keys = np.sort(
        keys >> _POSITION_BITS << _POSITION_BITS | np.arange(len(keys), dtype=np.uint64)
    )
    positions = (sorted_keys & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).view(
        np.int64
    )
    sorted_keys >>= _POSITION_BITS
    group_ids = group_ids[positions]
    seen = np.zeros(len(keys), bool)
    seen[positions[1:]] = (sorted_keys[1:] == sorted_keys[:-1]) & (
        group_ids[1:] == group_ids[:-1]
    )
    return seen
