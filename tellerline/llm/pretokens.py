r"""Vectorised byte-level BPE pre-tokenization for a batch of texts.

The pre-token boundaries match those of the standard GPT-2 regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on a few neighbouring characters, so array comparisons are much faster than regex matching.
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tellerline.llm.arrays import concat_ranges

# One sample of each character class in the regex: letter, number, other and whitespace.
_CHAR_CLASS_SAMPLES = "a1!\t"
_SPACE_CLASS = _CHAR_CLASS_SAMPLES.index("\t")
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_pretoken_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the pre-token byte offsets in ``data``, a buffer of UTF-8 texts delimited by ``text_offsets``."""
    is_text_boundary = np.zeros(len(data) + 3, bool)
    is_text_boundary[text_offsets] = True
    char_classes = np.frombuffer(
        bytearray(data).translate(_build_ascii_class_table()), np.uint8
    )
    lead_offsets = (data >= 0xC0).nonzero()[0]
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    char_classes[concat_ranges(lead_offsets, widths)] = _classify_multibyte_chars(
        data, lead_offsets, widths
    ).repeat(widths)

    is_start = is_text_boundary[: len(data) + 1].copy()
    class_changes = char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next pre-token.
    is_last_whitespace = (
        class_changes & (char_classes[:-1] == _SPACE_CLASS) & ~is_start[1:-1]
    )
    is_start[1:-1] |= class_changes & ~(is_last_whitespace & (data[:-1] == ord(" ")))
    is_start[:-2] |= is_last_whitespace
    last_byte_offsets = lead_offsets + widths - 1
    is_start[lead_offsets] |= is_start[last_byte_offsets]
    is_start[last_byte_offsets] = False

    apostrophes = (data == ord("'")).nonzero()[0]
    apostrophes = apostrophes[is_start[apostrophes]]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[data[matches + distance] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start.nonzero()[0]


@cache
def _classify_char(character: str) -> int:
    """Classify ``character`` using the tokenizers library, whose Unicode version defines letters and numbers."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    return next(
        char_class
        for char_class, sample in enumerate(_CHAR_CLASS_SAMPLES)
        if len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1
    )


@cache
def _build_ascii_class_table() -> bytes:
    return bytes(_classify_char(chr(code_point)) for code_point in range(128)) + bytes(
        128
    )


def _classify_multibyte_chars(
    data: np.ndarray, lead_offsets: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    code_points = data[lead_offsets] & (0x7F >> widths)
    for byte_index in range(1, 4):
        code_points = np.where(
            byte_index < widths,
            code_points << 6
            | (data.take(lead_offsets + byte_index, mode="clip") & 0x3F),
            code_points,
        )
    counts = np.bincount(code_points)
    class_table = np.zeros(len(counts), np.uint8)
    class_table[counts > 0] = [
        _classify_char(chr(code_point)) for code_point in counts.nonzero()[0]
    ]
    return class_table[code_points]
