"""Pack tokenised documents into training sequences using minimum bin slack.

Each sequence takes the best-fitting combination of the remaining pieces, found by subset-sum dynamic programming on
bitsets. Pieces of equal length are interchangeable, so planning needs only a length histogram, which has at most
``capacity`` entries regardless of corpus size. Each combination is repeated until its pieces run out, which keeps the
plan similarly small, so one global plan covers the corpus. Spark ranks the pieces within each length to assign them
to positions in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerline.llm.bpe import ID_BYTES
from tellerline.llm.tasks import materialise_wide_rows, configure_session
from tellerline.session import configured, get_shuffle_partitions
from tellerline.sources.scratch import ScratchFolder

_PLAN_COLUMNS = (
    "planned",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    encoded: DataFrame, capacity: int = 2048, separator_id: int = 0
) -> DataFrame:
    """Split each row into pieces with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids``.

    ``separator_id`` is appended to every document, so empty or null ``token_ids`` produce one piece of length 1.
    Only documents longer than ``capacity`` are split: the first piece holds the remainder, and all others are full.
    Duplicate rows each produce their own pieces. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    ids = F.concat(
        F.coalesce("token_ids", F.lit(b"")),
        F.lit(separator_id.to_bytes(ID_BYTES, "little")),
    )
    num_tokens = f"(length(ids) DIV {ID_BYTES})"
    start = f"greatest(stop - {capacity}, 0)"
    length = f"least(stop, {capacity})"
    piece_tokens = (
        f"substring(ids, int({start} * {ID_BYTES} + 1), int({length} * {ID_BYTES}))"
    )
    stops = f"sequence(({num_tokens} - 1) % {capacity} + 1, {num_tokens}, {capacity})"
    pieces = f"transform({stops}, (stop, piece) -> struct(piece, {start}, {length}, {piece_tokens}))"
    documents = encoded.select("doc_id", ids.alias("ids"))
    return documents.selectExpr(
        "doc_id", f"inline_outer({pieces}) AS (piece, start, length, token_ids)"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` based on its ``length``.

    Sequences are numbered from 0, filled contiguously, and hold at most ``capacity`` tokens. The assignment among
    equal-length pieces is arbitrary but stable once this function returns. Both columns are null if the length is
    null, below 1 or above ``capacity``. Other columns pass through unless they share a name with an added column.
    """
    spark = configure_session(pieces.sparkSession)
    indexed_pieces = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("given"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.monotonically_increasing_id().alias("number"),
    )
    with configured(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        indexed_pieces = materialise_wide_rows(
            ScratchFolder(spark, "packing"), indexed_pieces
        )
    counts = dict(
        indexed_pieces.where(F.col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    plan = pa.Table.from_pylist(
        list(_plan_placements(counts, capacity)),
        pa.schema(dict.fromkeys(_PLAN_COLUMNS, pa.int64())),
    )

    ranked = _rank_within_length(indexed_pieces, counts, get_shuffle_partitions(spark))
    join_condition = F.expr(
        "length = planned AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(
        F.broadcast(spark.createDataFrame(plan)), join_condition, "left"
    ).selectExpr(
        "given.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``doc_ids``, ``lengths`` and ``token_ids``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    ).alias("parts")
    return (
        packed_pieces.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        )
    )


def iter_best_fit_combinations(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield length combinations and their repeat counts until the length histogram ``counts`` is exhausted.

    Each combination is as full as the remaining pieces allow. Ties are broken in favour of longer pieces, which
    saves short pieces for the gaps that only they can fill.
    """
    remaining = {length: counts[length] for length in sorted(counts) if counts[length]}
    while remaining:
        combination = _find_best_fit(remaining, capacity)
        repeats = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del remaining[length]
        yield combination, repeats


def _find_best_fit(counts: dict[int, int], capacity: int) -> Counter:
    """Return the combination of lengths with the largest total that fits in ``capacity``.

    ``counts`` must be ordered by ascending length. Bit s of a bitset is set if a subset of the pieces so far sums to s.
    """
    full_mask = (2 << capacity) - 1
    reachable, reachable_before = 1, {}
    for length, count in counts.items():
        if reachable == full_mask:
            break
        reachable_before[length] = reachable
        copies = min(count, capacity // length)
        batch_size = 1
        while copies:
            batch_size = min(batch_size, copies)
            reachable |= (reachable << batch_size * length) & full_mask
            copies = copies - batch_size
            batch_size = 2 * batch_size

    combination = Counter()
    remainder = reachable.bit_length() - 1
    for length in reversed(counts):
        if length <= remainder:
            shorter_sums = reachable_before.get(length, full_mask)
            copies = min(counts[length], remainder // length)
            while not shorter_sums >> (remainder - copies * length) & 1:
                copies -= 1
            if copies:
                combination[length] = copies
                remainder -= copies * length
                if not remainder:
                    break
    return combination


def _plan_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield one plan row per length in each combination, mapping a range of piece ranks to sequences and offsets."""
    next_rank, next_sequence = Counter(), 0
    for combination, repeats in iter_best_fit_combinations(counts, capacity):
        offset = 0
        for length, copies in combination.items():
            yield dict(
                zip(
                    _PLAN_COLUMNS,
                    (
                        length,
                        next_rank[length],
                        next_rank[length] + repeats * copies,
                        copies,
                        next_sequence,
                        offset,
                    ),
                )
            )
            next_rank[length] += repeats * copies
            offset += copies * length
        next_sequence += repeats


def _rank_within_length(
    indexed_pieces: DataFrame, counts: Mapping[int, int], num_partitions: int
) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` within each length, salting to avoid skew on the most common lengths."""
    num_salts = (
        4
        * num_partitions
        * max(counts.values(), default=1)
        // max(sum(counts.values()), 1)
        + 1
    )
    salted = indexed_pieces.withColumn(
        "salt", F.pmod(F.xxhash64("number"), F.lit(num_salts))
    )
    cumulative_window = Window.partitionBy("length").orderBy("salt")
    salt_counts = salted.groupBy("length", "salt").count()
    rank_offsets = salt_counts.select(
        "length",
        "salt",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("base"),
    )
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("number")
    )
    return salted.join(rank_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("base") + rank_in_salt - 1
    )
