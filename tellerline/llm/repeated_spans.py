"""Exact substring deduplication: remove every span of text that also occurs elsewhere in the corpus.

A *window* is a substring of ``min_bytes`` bytes within a document. A suffix array of a large corpus does not fit on
one machine, so windows are partitioned such that identical windows always land in the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length substrings. Adjacent windows usually share
   an anchor and are shuffled together as one *segment* of text.
2. Anchors are counted across the corpus. A window with a unique anchor cannot repeat and is not shuffled. Windows
   with a hot anchor are re-keyed by their own hash, so that a frequent passage does not skew any shard.
3. Identical segments are deduplicated, and all their windows are marked as repeated. Where distinct segments share an
   anchor, a shard builds their suffix array: a window repeats if an adjacent suffix starts with the same bytes.

Hashes only determine where bytes are compared, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerline.llm.arrays import (
    GOLDEN_RATIO_MULTIPLIER,
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    packed,
    iter_chunk_slices,
    concat_ranges,
    find_runs,
    mix_keys,
    deserialize_batch,
)
from tellerline.llm.blocks import Block, Blocks, assign_buckets
from tellerline.llm.suffix_array import build_suffix_array
from tellerline.llm.tasks import materialise_wide_rows, map_groups
from tellerline.settings import SizeSetting
from tellerline.sources.scratch import ScratchFolder

# An anchor with more segments than this is treated as a hot key.
MAX_ANCHOR_SEGMENTS = SizeSetting("spark.tellerline.llm.maxAnchorSegments", 10_000)

_ADDED_COLUMNS_SCHEMA = (
    "kept_bytes BINARY, removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)
_SHARD_BYTES = 3 << 19
# Number of windows hashed or compared at a time, chosen to keep the arrays in the CPU cache.
_WINDOWS_PER_STEP = 1 << 15
_BYTE_HASHES = mix_keys(np.arange(1, 257, dtype=np.uint64))


def remove_repeats(
    df: DataFrame, min_bytes: int = 200, whole_characters: bool = False
) -> DataFrame:
    """Add the ``kept_bytes`` and the ``removed_spans`` (as byte offsets) of each document's UTF-8 ``text``.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at another position, in the
    same or another document. Every occurrence is removed, and matches never cross documents. Spans are maximal,
    sorted and end-exclusive. ``whole_characters`` extends them to character boundaries to keep the output valid UTF-8.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Each row is a separate document,
    so duplicate rows match each other. Other columns pass through unless their name collides with an added column.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    spark = df.sparkSession
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    df = df.drop(*added_schema.names).withColumn("text", F.col("text").cast("string"))
    # Python tasks do not support arbitrary column names, so give the pass-through columns positional aliases.
    original_names = df.columns
    df = df.toDF(
        *(
            name if name == "text" else f"column_{i}"
            for i, name in enumerate(original_names)
        )
    )
    scratch = ScratchFolder(spark, "repeats")
    blocks = Blocks(df, scratch)
    anchoring = _AnchorSegmenter(min_bytes, MAX_ANCHOR_SEGMENTS.value(spark))

    counts = {"anchors": blocks.count(anchoring.anchors)}
    if not counts["anchors"].where(F.col("highest") > anchoring.max_segments).isEmpty():
        counts["windows"] = blocks.count(anchoring.crowded_window_hashes, **counts)
    segments_df = blocks.map(
        partial(_partition_segments, anchoring, blocks.buckets),
        "block BIGINT, bucket INT, segments BINARY, known_spans BINARY",
        **counts,
    )
    schema = "block BIGINT, bucket INT, content BINARY"
    spans_df = materialise_wide_rows(
        scratch,
        map_groups(
            partial(_search_bucket, min_bytes),
            segments_df,
            ["bucket"],
            schema,
            blocks.tasks,
        ),
    )
    result_df = blocks.map(
        partial(_remove_spans, whole_characters),
        StructType([*df.schema, *added_schema]),
        spans=spans_df,
    )
    return result_df.toDF(*original_names, *added_schema.names)


class _Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor, each with its start offset in the block and window count."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    def where(self, selector: np.ndarray) -> "_Segments":
        return _Segments(*(values[selector] for values in self))


@dataclass(frozen=True)
class _AnchorSegmenter:
    window: int
    max_segments: int

    def anchors(self, block: Block) -> np.ndarray:
        return self._segments(block).anchor

    def crowded_window_hashes(self, block: Block) -> np.ndarray:
        _, hot, _ = self._sorted_out(block)
        return self._single_windows(block, hot).anchor

    def suspects(self, block: Block) -> tuple[_Segments, _Segments]:
        """Return candidate segments, whose anchor is not unique, and extra copies already known to repeat."""
        regular, hot, extra_copies = self._sorted_out(block)
        hot_windows = self._single_windows(block, hot)
        hot_windows = hot_windows.where(
            block.corpus_counts("windows", hot_windows.anchor) > 1
        )
        return _Segments(*map(np.concatenate, zip(regular, hot_windows))), extra_copies

    def ends(self, segments: _Segments) -> np.ndarray:
        return segments.start + segments.windows + self.window - 1

    def numbered(
        self, text: bytes, segments: _Segments
    ) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode ``segments``, returning their distinct contents and the code of each segment."""
        code_by_content: dict[bytes, int] = {}
        bounds = zip(segments.start.tolist(), self.ends(segments).tolist())
        codes = np.array(
            [
                code_by_content.setdefault(text[start:end], len(code_by_content))
                for start, end in bounds
            ],
            np.int64,
        )
        return list(code_by_content), codes

    def _sorted_out(self, block: Block) -> tuple[_Segments, _Segments, _Segments]:
        """Split segments with a shared anchor into regular ones, up to two copies of each hot one, and extra copies."""
        segments = self._segments(block)
        counts = block.corpus_counts("anchors", segments.anchor)
        hot = segments.where(counts > self.max_segments)
        _, codes = self.numbered(flatten_bytes(block.rows["text"])[0].tobytes(), hot)
        order = codes.argsort(kind="stable")
        is_extra_copy = np.zeros(len(codes), bool)
        is_extra_copy[order[2:]] = codes[order[2:]] == codes[order[:-2]]
        regular = segments.where((counts > 1) & (counts <= self.max_segments))
        return regular, hot.where(~is_extra_copy), hot.where(is_extra_copy)

    def _segments(self, block: Block) -> _Segments:
        """Group all windows into segments. A segment's windows share one anchor occurrence, so they are distinct."""
        data, offsets = flatten_bytes(block.rows["text"])
        anchor_width = (self.window + 1) // 2
        anchor_chunks = [np.zeros(0, np.uint64)]
        start_chunks = [np.zeros(0, np.int64)]
        for base in range(0, len(data) - self.window + 1, _WINDOWS_PER_STEP):
            hashes = _rolling_hashes(
                data[base : base + _WINDOWS_PER_STEP + self.window - 1], anchor_width
            )
            min_hashes = _reduce_sliding_windows(
                np.minimum, hashes, self.window - anchor_width + 1
            )
            is_start = np.ones(len(min_hashes), bool)
            is_start[1:] = (min_hashes[1:] != min_hashes[:-1]) | (
                min_hashes[:-1] == hashes[: len(min_hashes) - 1]
            )
            is_start[
                offsets[slice(*offsets.searchsorted([base, base + len(min_hashes)]))]
                - base
            ] = True
            anchor_chunks.append(min_hashes[is_start])
            start_chunks.append(is_start.nonzero()[0] + base)
        starts = np.concatenate(start_chunks)
        document_ends = offsets[offsets.searchsorted(starts, "right")]
        window_counts = (
            np.minimum(
                np.append(starts[1:], len(data)), document_ends - self.window + 1
            )
            - starts
        )
        return _Segments(
            mix_keys(np.concatenate(anchor_chunks)), starts, window_counts
        ).where(window_counts > 0)

    def _single_windows(self, block: Block, segments: _Segments) -> _Segments:
        data, _ = flatten_bytes(block.rows["text"])
        starts = concat_ranges(segments.start, segments.windows)
        hashes = np.empty(len(starts), np.uint64)
        for offset, length in zip(*find_runs(starts // _WINDOWS_PER_STEP)):
            window_starts = starts[offset : offset + length]
            chunk_hashes = _rolling_hashes(
                data[window_starts[0] : window_starts[-1] + self.window], self.window
            )
            hashes[offset : offset + length] = chunk_hashes[
                window_starts - window_starts[0]
            ]
        return _Segments(mix_keys(hashes), starts, np.ones(len(starts), np.int64))


def _reduce_sliding_windows(combine, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The last two operands may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    multipliers = iter(_BYTE_HASHES | np.uint64(1))
    return (
        _reduce_sliding_windows(
            lambda left, right: left * next(multipliers) + right,
            _BYTE_HASHES.take(data),
            width,
        )
        * GOLDEN_RATIO_MULTIPLIER
    )


def _partition_segments(
    anchoring: _AnchorSegmenter, buckets: int, block: Block
) -> Iterator[pa.RecordBatch]:
    """Emit one row of distinct segments per bucket. Duplicates within the block are recorded as known spans."""
    candidates, extra_copies = anchoring.suspects(block)
    if not len(candidates.start):
        return
    text = flatten_bytes(block.rows["text"])[0].tobytes()
    candidates = candidates.where(candidates.anchor.argsort())
    bucket_ids = assign_buckets(candidates.anchor, buckets)
    bucket_starts, bucket_sizes = find_runs(bucket_ids)
    serialized_segments, known_spans = [], []
    for start, size in zip(bucket_starts, bucket_sizes):
        segments = candidates.where(slice(start, start + size))
        contents, codes = anchoring.numbered(text, segments)
        _, first_indices, copy_counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        columns = {
            "anchor": segments.anchor[first_indices],
            "start": segments.start[first_indices],
            "copies": copy_counts,
            "text": contents,
        }
        serialized_segments.append(packed(pa.record_batch(columns)))
        duplicates = segments.where(copy_counts[codes] > 1)
        known_spans.append(
            _merge_spans(duplicates.start, anchoring.ends(duplicates)).tobytes()
        )
    known_spans[block.number % len(bucket_starts)] += _merge_spans(
        extra_copies.start, anchoring.ends(extra_copies)
    ).tobytes()
    yield pa.record_batch(
        {
            "block": np.full(len(bucket_starts), block.number),
            "bucket": bucket_ids[bucket_starts],
            "segments": serialized_segments,
            "known_spans": known_spans,
        }
    )


def _search_bucket(window: int, parcels: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """For each input row of a bucket, emit the repeated spans found in its block as (start, end) offsets."""
    batches = [
        deserialize_batch(payload) for payload in parcels["segments"].to_pylist()
    ]
    source_rows = np.arange(len(parcels)).repeat(
        [len(segments) for segments in batches]
    )
    segments = (
        pa.concat_batches(batches)
        .append_column("parcel", pa.array(source_rows))
        .sort_by("anchor")
    )
    encoded = pc.dictionary_encode(segments["text"])
    codes = encoded.indices.to_numpy()
    anchors = np.empty(len(encoded.dictionary), np.uint64)
    anchors[codes] = segments["anchor"].to_numpy()
    is_duplicate = np.bincount(codes, segments["copies"].to_numpy()) > 1

    offsets = lengths_to_offsets(byte_lengths(encoded.dictionary))
    starts, ends = _find_repeated_spans(
        encoded.dictionary, anchors, is_duplicate, window
    )
    span_offsets = starts.searchsorted(offsets)
    span_counts = np.diff(span_offsets)[codes]
    span_indices = concat_ranges(span_offsets[codes], span_counts)
    shift = (segments["start"].to_numpy() - offsets[codes]).repeat(span_counts)
    source_rows = segments["parcel"].to_numpy().repeat(span_counts)
    spans = np.column_stack([starts[span_indices] + shift, ends[span_indices] + shift])[
        source_rows.argsort()
    ]
    spans_by_row = np.split(
        spans, np.bincount(source_rows, minlength=len(parcels)).cumsum()[:-1]
    )
    payload = [
        known + new.tobytes()
        for known, new in zip(parcels["known_spans"].to_pylist(), spans_by_row)
    ]
    yield pa.record_batch(
        {"block": parcels["block"], "bucket": parcels["bucket"], "content": payload}
    )


def _find_repeated_spans(
    segments: pa.Array, anchors: np.ndarray, is_duplicate: np.ndarray, window: int
) -> np.ndarray:
    """Return the starts and ends of repeats in the concatenated ``segments`` (distinct and sorted by anchor)."""
    offsets = lengths_to_offsets(byte_lengths(segments))
    spans = [np.column_stack([offsets[:-1][is_duplicate], offsets[1:][is_duplicate]])]
    run_starts, run_lengths = find_runs(anchors)
    run_starts = run_starts[run_lengths > 1]
    run_lengths = run_lengths[run_lengths > 1]
    for shard in iter_chunk_slices(
        offsets[run_starts + run_lengths] - offsets[run_starts], _SHARD_BYTES
    ):
        segment_indices = concat_ranges(run_starts[shard], run_lengths[shard])
        text, bounds = flatten_bytes(segments.take(segment_indices))
        match_starts = _find_repeated_windows(text, bounds, window)
        local_indices = bounds.searchsorted(match_starts, "right") - 1
        match_starts += offsets[segment_indices[local_indices]] - bounds[local_indices]
        spans.append(_merge_spans(match_starts, match_starts + window))
    return _merge_spans(*np.concatenate(spans).T).T


def _find_repeated_windows(
    text: np.ndarray, bounds: np.ndarray, window: int
) -> np.ndarray:
    """Return the start offsets of windows that occur more than once in ``text`` without crossing ``bounds``."""
    is_window_start = np.zeros(len(text), bool)
    is_window_start[concat_ranges(bounds[:-1], np.diff(bounds) - window + 1)] = True
    suffixes = build_suffix_array(text)
    suffixes = suffixes[is_window_start.take(suffixes)]
    windows = sliding_window_view(text, window)
    is_repeated = np.zeros(len(text), bool)
    for start in range(0, len(suffixes), _WINDOWS_PER_STEP):
        chunk = suffixes[start : start + _WINDOWS_PER_STEP + 1]
        prefixes = to_binary_array(
            windows[chunk].ravel(), np.arange(len(chunk) + 1) * window
        )
        matches_next = pc.equal(prefixes[:-1], prefixes[1:]).to_numpy(
            zero_copy_only=False
        )
        is_repeated[chunk[:-1][matches_next]] = is_repeated[chunk[1:][matches_next]] = (
            True
        )
    return is_repeated.nonzero()[0]


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray | None = None
) -> np.ndarray:
    """Merge overlapping spans into (start, end) rows. Adjacent spans merge unless they meet at one of ``boundaries``.

    If ``boundaries`` is None, any offset could be a boundary, so adjacent spans stay separate.
    """
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    starts, ends = np.sort(starts), np.sort(ends)
    is_break = starts[1:] >= ends[:-1]
    if boundaries is not None:
        is_break = (starts[1:] > ends[:-1]) | (
            is_break & np.isin(starts[1:], boundaries)
        )
    return np.column_stack(
        [starts[np.append(True, is_break)], ends[np.append(is_break, True)]]
    )


def _remove_spans(whole_characters: bool, block: Block) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(block.rows["text"])
    starts, ends = (
        np.frombuffer(b"".join(block.notes.get("spans", [])), np.int64).reshape(-1, 2).T
    )
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    starts, ends = _merge_spans(starts, ends, offsets).T
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = (np.arange(len(bounds) - 1) % 2 == 0).repeat(np.diff(bounds))
    span_offsets = starts.searchsorted(offsets)
    document_starts = offsets[:-1].repeat(np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - document_starts, ends - document_starts], ["start", "end"]
    )
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    yield block.rows.append_column("kept_bytes", kept_bytes).append_column(
        "removed_spans", to_list_array(spans, span_offsets)
    )
