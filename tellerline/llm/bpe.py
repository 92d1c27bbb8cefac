"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the matching decoder.

A token sequence is the BPE encoding of its bytes if and only if all adjacent tokens are compatible. The last token
of each prefix is therefore unique: among the tokens an automaton matches as ending there, it is the one compatible
with the last token of the preceding prefix. The encoder stores these tokens and backtracks from the end.
It never applies a merge, and runs in time linear in the length of the text.

Token ids are stored as a single binary value of little-endian unsigned 32-bit integers, which Spark can slice and
hash directly, and which ``numpy.frombuffer(ids, "<u4")`` reads without a copy.
"""

import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.llm.arrays import (
    GOLDEN_RATIO_MULTIPLIER,
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
)
from tellerline.llm.pretokens import find_pretoken_offsets
from tellerline.llm.tasks import map_texts, configure_session
from tellerline.llm.vocabulary import Vocabulary, read_vocabulary

ID_BYTES = 4

# Larger chunks speed up encoding because more pretokens repeat. For decoding they would only use more memory.
_CHUNK_BYTES = 5 << 20
_DECODE_CHUNK_BYTES = 1 << 19
# Pretokens up to this length are vectorised, one array step per byte. The few longer ones are encoded individually.
_MAX_VECTORISED_BYTES = 48
_CACHE_BITS = 21


def encode(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode each document's full ``text`` into a ``token_ids`` column; see ``read_vocabulary`` for the path.

    The ids match those of the tokenizers library without added special tokens, truncation or padding. As in that
    library, a special token that appears literally in the text gets its own id. Null text is treated as empty and has
    no ids. Rows are encoded independently. An existing ``token_ids`` column is replaced; other columns pass through.
    """
    encoder = configure_session(documents.sparkSession).sparkContext.broadcast(
        Encoder(read_vocabulary(tokenizer_path))
    )
    ids = map_texts(
        lambda texts: encoder.value.encode(texts), F.col("text"), "BINARY", _CHUNK_BYTES
    )
    return documents.withColumn("token_ids", ids)


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, into a ``text`` column.

    As in the tokenizers library, unknown ids are skipped and invalid UTF-8 becomes U+FFFD. Null is treated as an
    empty sequence. An existing ``text`` column is replaced; other columns pass through.
    """
    decoder = configure_session(encoded.sparkSession).sparkContext.broadcast(
        Decoder(read_vocabulary(tokenizer_path))
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(byte_lengths(ids), _DECODE_CHUNK_BYTES)
        return pa.concat_arrays([decoder.value.decode(ids[chunk]) for chunk in chunks])

    return encoded.withColumn("text", F.arrow_udf(decode_batch, "STRING")("token_ids"))


class Decoder:
    """Batch decoder for Arrow arrays of token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # All unknown ids map to the trailing empty entry.
        self._contents = pa.array([*vocabulary.contents, b""], pa.large_binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"token ids take {ID_BYTES} bytes each")
        text, token_starts = flatten_bytes(
            self._contents.take(np.minimum(data.view("<u4"), len(self._contents) - 1))
        )
        texts = to_binary_array(text, token_starts[offsets // ID_BYTES])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


class Encoder:
    """Batch encoder for Arrow arrays of text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._ids = np.array(vocabulary.ids, "<u4")
        self._sizes = np.array(vocabulary.sizes, np.int64)
        self._longest = np.array(vocabulary.longest, np.int64)
        self._shorter = np.array(vocabulary.shorter, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Pretokens repeat often, so they are deduplicated before encoding."""
        data, offsets = flatten_bytes(texts)
        starts, ends, added_ids = self._added_tokens(data, offsets).T
        boundaries = find_pretoken_offsets(
            data, np.concatenate([offsets, starts, ends])
        )
        if len(starts):
            boundaries = boundaries[
                starts.searchsorted(boundaries)
                == ends.searchsorted(boundaries, "right")
            ]
        pretokens = pc.dictionary_encode(to_binary_array(data, boundaries))
        ids, id_offsets = self._encode_pieces(*flatten_bytes(pretokens.dictionary))

        indices = pretokens.indices.to_numpy(zero_copy_only=False, writable=True)
        indices[boundaries.searchsorted(starts)] = len(
            pretokens.dictionary
        ) + np.arange(len(starts))
        id_offsets = np.append(id_offsets, len(ids) + 1 + np.arange(len(starts)))
        ids_by_pretoken = to_binary_array(
            np.append(ids, added_ids.astype("<u4")), id_offsets
        ).take(indices)
        all_ids, pretoken_starts = flatten_bytes(ids_by_pretoken)
        return to_binary_array(
            all_ids, pretoken_starts[boundaries.searchsorted(offsets)]
        )

    def _added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start, end and id of each added token that appears literally within a text."""
        added_tokens = self._vocabulary.added
        text = data.tobytes()
        matches = []
        if any(content in text for content in added_tokens):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            )
            for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                matches += [
                    (*match.span(), added_tokens[match[0]])
                    for match in pattern.finditer(text, start, stop)
                ]
        return np.array(matches, np.int64).reshape(-1, 3)

    def _encode_pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pretokens, and their offsets."""
        last_token = np.zeros(len(data), np.int32)
        is_token_end = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:]
        is_short = ends - starts <= _MAX_VECTORISED_BYTES
        self._solve_together(
            data, starts[is_short], ends[is_short], last_token, is_token_end
        )
        for start, end in zip(starts[~is_short], ends[~is_short]):
            self._solve_alone(
                data[start:end].tobytes(),
                last_token[start:end],
                is_token_end[start:end],
            )
        return (
            self._ids.take(last_token[is_token_end]),
            lengths_to_offsets(is_token_end)[offsets],
        )

    def _solve_alone(
        self, pretoken: bytes, last_token: np.ndarray, is_token_end: np.ndarray
    ) -> None:
        """Record the last token of every prefix, then backtrack from the end to mark token boundaries."""
        vocabulary = self._vocabulary
        tokens = []
        state = 0
        for position, byte in enumerate(pretoken):
            state = vocabulary.step(state, byte)
            token = vocabulary.longest[state]
            while (
                size := vocabulary.sizes[token]
            ) <= position and not vocabulary.compatible(tokens[-size], token):
                token = vocabulary.shorter[token]
            tokens.append(token)
        last_token[:] = tokens
        position = len(pretoken) - 1
        while position >= 0:
            is_token_end[position] = True
            position -= vocabulary.sizes[tokens[position]]

    def _solve_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_token: np.ndarray,
        is_token_end: np.ndarray,
    ) -> None:
        """Run a vectorised equivalent of ``_solve_alone`` over many pretokens in ``data``."""
        positions = starts
        stops = ends
        states = np.zeros(len(starts), np.int64)
        for offset in range((ends - starts).max(initial=0)):
            states = self._steps(states, data.take(positions))
            pending = positions
            tokens = self._longest.take(states)
            while len(pending):
                last_token[pending] = tokens
                sizes = self._sizes.take(tokens)
                non_initial = (sizes <= offset).nonzero()[0]
                pending = pending.take(non_initial)
                tokens = tokens.take(non_initial)
                rejected = (
                    self._compatible(
                        last_token.take(pending - sizes.take(non_initial)), tokens
                    )
                    == 0
                ).nonzero()[0]
                pending = pending.take(rejected)
                tokens = self._shorter.take(tokens.take(rejected))
            active = (positions + 1 < stops).nonzero()[0]
            positions = positions.take(active) + 1
            stops = stops.take(active)
            states = states.take(active)
        positions = ends - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._sizes.take(last_token.take(positions))
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )

    @cached_property
    def _steps(self) -> "_Memo":
        return _Memo(self._vocabulary.step)

    @cached_property
    def _compatible(self) -> "_Memo":
        return _Memo(self._vocabulary.compatible)


class _Memo:
    """Applies a function of two integers element-wise, memoising results in a fixed-size, direct-mapped cache."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self._function = function
        self._keys = np.full(1 << _CACHE_BITS, -1)
        self._values = np.zeros(1 << _CACHE_BITS, np.int32)

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        keys = firsts.astype(np.int64) << 32 | seconds
        slots = _hash_to_cache_slots(keys)
        values = self._values.take(slots)
        misses = (self._keys.take(slots) != keys).nonzero()[0]
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_values = np.array(
                [self._function(*divmod(key, 1 << 32)) for key in new_keys.tolist()],
                np.int32,
            )
            values[misses] = new_values[inverse]
            slots, first_indices = np.unique(
                _hash_to_cache_slots(new_keys), return_index=True
            )
            self._keys[slots], self._values[slots] = (
                new_keys[first_indices],
                new_values[first_indices],
            )
        return values


def _hash_to_cache_slots(keys: np.ndarray) -> np.ndarray:
    return (
        keys.view(np.uint64) * GOLDEN_RATIO_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
    ).view(np.int64)
