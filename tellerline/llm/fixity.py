"""Audit the fixity of web archive replicas using Merkle trees.

A replica's tree has six levels: the root, hash buckets of files (``SHELF``), files, 16 MiB and 64 KiB ranges within a
file, and the records that start in each range. A record's digest covers its stored bytes; any other digest covers the
names and digests of the node's children in order. Ranges are defined by byte offset rather than record count, so
corruption that merges two records does not shift the rest of the tree. Trees are tables, so they can be stored and
compared with later snapshots or with another site's trees without transferring the archives.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerline.llm.warc import Record, map_archives
from tellerline.operators.lookups import union_by_name
from tellerline.sources.scratch import ScratchFolder

ROOT, SHELF, FILE, WIDE_RANGE, NARROW_RANGE, RECORD = range(6)

# At these levels, a node covers all offsets that are equal after dropping this many low bits.
_OFFSET_BITS = {WIDE_RANGE: 24, NARROW_RANGE: 16, RECORD: 0}
_BUCKET_PREFIX_LENGTH = 3
_NODE_SCHEMA = (
    "level INT, node STRING, parent STRING, digest BINARY, "
    "file STRING, offset BIGINT, length BIGINT, intact BOOLEAN, record_id STRING, target_uri STRING"
)


class _Node(NamedTuple):
    level: int
    node: str
    parent: str
    digest: bytes
    file: str | None = None
    offset: int | None = None
    length: int | None = None
    intact: bool | None = None
    record_id: str | None = None
    target_uri: str | None = None


def build_merkle_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Build a Merkle tree of the archives under ``folder``, as rows of ``level``, ``node``, ``parent`` and ``digest``.

    Record nodes also have their location and identifiers. Unreadable bytes become a record that is not ``intact``, so
    the root covers every byte. Empty files are treated as absent, and a folder without archives produces no nodes.
    """
    path = f"{ScratchFolder(spark, 'merkle').path}/nodes"
    map_archives(spark, folder, _build_file_tree, _NODE_SCHEMA).write.partitionBy(
        "level"
    ).parquet(path)
    file_subtrees = spark.read.schema(_NODE_SCHEMA).parquet(path)
    bucket_nodes = _build_parent_nodes(
        file_subtrees.where(F.col("level") == FILE), SHELF, ""
    )
    return union_by_name(
        [_build_parent_nodes(bucket_nodes, ROOT, None), bucket_nodes, file_subtrees]
    )


def audit_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Build each replica's Merkle tree and run ``compare_trees``. ``folders`` maps replica names to archive folders."""
    return compare_trees(
        {name: build_merkle_tree(spark, folder) for name, folder in folders.items()}
    )


def compare_trees(trees: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``replica``, with its ``verdict``, for every location where the replicas differ.

    Comparison starts at the roots and descends only into mismatched nodes. A location is a ``file`` and ``offset``,
    reported with the ``record_id`` and ``target_uri`` of the copy with the most votes and each replica's own
    ``length``. The verdict is ``missing`` if no record starts there, ``corrupt`` if it fails its own checksums,
    ``outvoted`` if more replicas have another intact version, ``disputed`` if the vote is tied, and otherwise ``sound``.
    Identical replicas produce no rows, even if they are empty or identically corrupted.
    """
    if len(trees) < 2:
        raise ValueError("an audit needs at least two replicas")
    nodes = union_by_name(
        tree.withColumn("replica", F.lit(name)) for name, tree in trees.items()
    )
    scratch = ScratchFolder(nodes.sparkSession, "audit")
    is_unanimous = (
        (F.count("*") == len(trees)) & (F.min("digest") == F.max("digest"))
    ).alias("unanimous")
    frontier = nodes.where(F.col("level") == ROOT)
    for level in range(ROOT, RECORD + 1):
        mismatched = scratch.keep(
            frontier.groupBy("node")
            .agg(is_unanimous)
            .where("NOT unanimous")
            .select("node")
        )
        if level == RECORD or mismatched.isEmpty():
            break
        frontier = nodes.where(F.col("level") == level + 1).join(
            mismatched.toDF("parent"), "parent", "left_semi"
        )
    return _compute_verdicts(
        frontier.join(mismatched, "node", "left_semi"), list(trees)
    )


def _build_file_tree(file: str, records: Iterable[Record]) -> Iterator[_Node]:
    def build_subtree(
        level: int, name: str, parent: str, subtree_records: Iterable[Record]
    ) -> Iterator[_Node]:
        """Yield the subtree's nodes in post-order (children before their parent)."""
        if level == RECORD:
            (record,) = subtree_records
            identifiers = map(record.headers.get, ("warc-record-id", "warc-target-uri"))
            location = (file, record.offset, record.length)
            yield _Node(
                level,
                name,
                parent,
                record.digest,
                *location,
                record.intact,
                *identifiers,
            )
            return
        hasher = hashlib.sha256(bytes([level]))
        for range_idx, group in groupby(
            subtree_records, lambda record: record.offset >> _OFFSET_BITS[level + 1]
        ):
            for child in build_subtree(level + 1, f"{file}@{range_idx}", name, group):
                yield child
            hasher.update(range_idx.to_bytes(8) + child.digest)
        yield _Node(level, name, parent, hasher.digest())

    return build_subtree(
        FILE,
        file,
        hashlib.sha256(file.encode()).hexdigest()[:_BUCKET_PREFIX_LENGTH],
        records,
    )


def _build_parent_nodes(
    children: DataFrame, level: int, parent: str | None
) -> DataFrame:
    sorted_children = F.array_sort(
        F.collect_list(F.concat_ws("=", "node", F.hex("digest")))
    )
    digest = F.unhex(F.sha2(F.array_join(sorted_children, "\n"), 256))
    parents = children.groupBy(F.col("parent").alias("name")).agg(
        digest.alias("digest")
    )
    parent_col = F.lit(parent).cast("string")
    return parents.select(
        F.lit(level).alias("level"),
        F.col("name").alias("node"),
        parent_col.alias("parent"),
        "digest",
    )


def _compute_verdicts(records: DataFrame, replicas: list[str]) -> DataFrame:
    votes = F.count_if("intact").over(Window.partitionBy("node", "digest"))
    copy = F.struct("votes", "record_id", "target_uri", "replica", "length")
    locations = (
        records.withColumn("votes", votes)
        .groupBy("file", "offset")
        .agg(F.collect_list(copy).alias("copies"))
    )
    locations = locations.withColumn("best", F.array_max("copies")).withColumn(
        "replica", F.explode(F.lit(replicas))
    )
    locations = locations.withColumn(
        "own", F.expr("get(filter(copies, copy -> copy.replica = replica), 0)")
    )
    verdict = (
        F.when(F.expr("own IS NULL"), "missing")
        .when(F.expr("own.votes = 0"), "corrupt")
        .when(F.expr("own.votes < best.votes"), "outvoted")
        .when(
            F.expr(
                "size(filter(copies, copy -> copy.votes = best.votes)) > best.votes"
            ),
            "disputed",
        )
        .otherwise("sound")
    )
    return locations.select(
        "file",
        "offset",
        "replica",
        verdict.alias("verdict"),
        "own.length",
        "best.record_id",
        "best.target_uri",
    )
