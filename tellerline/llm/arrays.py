"""Array helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_keys(keys: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit keys, after which high and low bits are equally good."""
    for shift in (32, 29):
        keys = (keys ^ (keys >> np.uint64(shift))) * GOLDEN_RATIO_MULTIPLIER
    return keys ^ (keys >> np.uint64(32))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..., start + length - 1`` for each start and length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every run of equal neighbours."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return find_runs_from_breaks(values[1:] != values[:-1])


def find_runs_from_breaks(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every run, where ``breaks[i]`` says that item ``i + 1`` opens a new one."""
    is_edge = np.empty(len(breaks) + 2, bool)
    is_edge[0], is_edge[1:-1], is_edge[-1] = True, breaks, True
    edges = is_edge.nonzero()[0]
    return edges[:-1], edges[1:] - edges[:-1]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and their offsets. A null counts as empty."""
    binaries = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binaries.offset : binaries.offset + len(binaries) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The items of ``data`` between neighbouring offsets, each as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The values between neighbouring offsets, each as one list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_padded_matrix(vectors: pa.Array, dtype: type) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros to the length of the longest."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """``matrix`` cut, or filled up with zeros, to ``width`` columns."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy()


def iter_chunk_slices(
    sizes: np.ndarray, max_size: int, max_items: int = 1 << 16
) -> Iterator[slice]:
    """Consecutive slices of items that keep to both limits. An item above ``max_size`` gets a slice of its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        fitting = int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_items)
        yield slice(start, stop)
        start = stop


def packed(rows: pa.RecordBatch) -> bytes:
    """``rows`` as one compressed value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return zstandard.compress(sink.getvalue())


def deserialize_batch(content: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.decompress(content)).read_next_batch()


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The rows of each value of the integer columns ``keys``, from batches in which equal values are neighbours."""
    pending: list[pa.RecordBatch] = []
    current = None
    for batch in filter(len, batches):
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        starts, lengths = find_runs_from_breaks((values[1:] != values[:-1]).any(axis=1))
        for value, start, length in zip(values[starts].tolist(), starts, lengths):
            if pending and value != current:
                yield _merged(pending)
                pending = []
            current = value
            pending.append(batch.slice(start, length))
    if pending:
        yield _merged(pending)


def _merged(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
