"""Fixity checks that compare WARC file replicas using Merkle trees.

One tree is built per file replica. The leaves hash the file's segments, the next level hashes the leaves that start
in each offset range, and each higher level hashes a group of adjacent ranges, up to a single root. An audit compares
the roots and descends only into mismatched branches, so record-level comparison is limited to corrupted regions.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreatlas.llm.warc import scan_warc
from scoreatlas.operators.ranking import top_k_per_group
from scoreatlas.storage.scratch import stage

_NODE_KEY = ["file_path", "node"]


class MerkleTrees(NamedTuple):
    """Merkle trees for all files in ``replicas``, stored as one DataFrame per level from leaves to roots.

    Each row has a ``file_path``, a ``replica`` index, a ``node`` id, its ``parent`` id and its ``sha256``.
    A leaf's node id is its byte offset.
    """

    replicas: list[str]
    levels: list[DataFrame]

    def name_of(self, index_col: str) -> Column:
        """Look up the replica name for the index in ``index_col``."""
        return F.get(F.lit(self.replicas), index_col)


def build_merkle_trees(
    replicas: Mapping[str, DataFrame],
    range_bytes: int = 1 << 16,
    fan_out: int = 32,
    height: int = 4,
) -> MerkleTrees:
    """Scan each named replica's file table once and build a tree per file, with ``height`` levels above the leaves.

    All trees have the same shape, so a root hash depends only on the file's bytes and can be stored as its checksum.
    """
    scans = [
        scan_warc(files).withColumn("replica", F.lit(index))
        for index, files in enumerate(replicas.values())
    ]
    leaves = reduce(DataFrame.union, scans).drop("block", "record_type")
    levels = [
        stage(
            leaves.selectExpr(
                "*", "offset AS node", f"offset div {range_bytes} AS parent"
            )
        )
    ]
    for level in range(1, height + 1):
        children = F.sort_array(
            F.collect_list(F.format_string("%016x:%s", "node", "sha256"))
        )
        nodes = levels[-1].groupBy(
            "file_path", "replica", F.col("parent").alias("range")
        )
        nodes = nodes.agg(
            F.sha2(F.concat_ws(" ", F.lit(level), children), 256).alias("sha256")
        )
        parent = f"range div {fan_out}" if level < height - 1 else "0L"
        levels.append(
            stage(
                nodes.selectExpr(
                    "file_path",
                    "replica",
                    "range AS node",
                    f"{parent} AS parent",
                    "sha256",
                )
            )
        )
    return MerkleTrees(list(replicas), levels)


def _compare_replicas(
    nodes: DataFrame, trees: MerkleTrees, *extra_aggs: Column
) -> DataFrame:
    all_match = (F.count("*") == len(trees.replicas)) & (
        F.min("sha256") == F.max("sha256")
    )
    return nodes.groupBy(_NODE_KEY).agg(all_match.alias("agrees"), *extra_aggs)


def compare_roots(trees: MerkleTrees) -> DataFrame:
    """Return, per ``file_path``, whether all replicas match (``agrees``) and the ``roots`` of those with the file."""
    roots = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct(trees.name_of("replica"), "sha256")))
    )
    return _compare_replicas(trees.levels[-1], trees, roots.alias("roots")).drop("node")


def find_mismatched_leaves(trees: MerkleTrees) -> DataFrame:
    """Return the leaves under the branches that differ between replicas."""
    nodes = trees.levels[-1]
    for level in reversed(trees.levels[:-1]):
        mismatched = (
            _compare_replicas(nodes, trees)
            .filter("NOT agrees")
            .selectExpr("file_path", "node AS parent")
        )
        # Staging gives the planner size statistics, so a small set of branches is broadcast, avoiding a shuffle.
        nodes = level.join(stage(mismatched), ["file_path", "parent"], "left_semi")
    return stage(nodes)


def locate_corruption(trees: MerkleTrees) -> DataFrame:
    """Return one row per fault: ``replica``, ``file_path``, ``finding``, ``offset``, ``length`` and record details.

    A record's trusted copy is chosen among its valid copies by a vote on content, then offset, with ties going to
    the replica listed first. ``record_id`` and ``target_uri`` identify the record; ``restore_from``,
    ``restore_offset`` and ``restore_length`` locate the trusted copy. For a replica that differs, ``finding`` is:

    * ``damaged``: unparseable bytes start at the record's expected offset;
    * ``missing``: the record is not present, e.g. because the file is truncated, empty or absent;
    * ``altered``: the record is valid, but its bytes differ;
    * ``moved``: the record has the same bytes at a different offset;
    * ``unreadable``: the bytes are not a valid record, and no trusted record starts at their offset.

    Records with duplicate or missing ids are matched in offset order. Identical replicas produce no rows, even if
    they are empty or have the same corruption; use :func:`scan_warc` to detect that.
    """
    leaves = find_mismatched_leaves(trees)
    row_num = F.row_number().over(
        Window.partitionBy("file_path", "replica", "record_id").orderBy("offset")
    )
    records = leaves.filter("sound").withColumn(
        "record", F.struct("file_path", "record_id", row_num.alias("nth"))
    )

    votes = [
        F.count("*").over(Window.partitionBy("record", *keys))
        for keys in (["sha256"], ["sha256", "offset"])
    ]
    with_votes = records.withColumn("votes", F.array(*votes))
    expected = top_k_per_group(
        with_votes, ["record"], [F.desc("votes"), "replica"], 1
    ).select(
        "record",
        F.struct(
            "replica", "offset", "length", "sha256", "record_id", "target_uri"
        ).alias("trusted"),
        F.explode(F.sequence(F.lit(0), F.lit(len(trees.replicas) - 1))).alias("holder"),
    )
    segment = F.struct("offset", "length", "sha256")
    actual = records.select(
        "record", F.col("replica").alias("holder"), segment.alias("held")
    )
    mismatched = (
        expected.join(actual, ["record", "holder"], "left")
        .filter(
            "held IS NULL OR held.sha256 <> trusted.sha256 OR held.offset <> trusted.offset"
        )
        .selectExpr(
            "record.file_path",
            "holder",
            "IF(held IS NULL, trusted.offset, -1) AS gap",
            "trusted",
            "held",
        )
    )
    corrupt_segments = leaves.filter("NOT sound").select(
        "file_path",
        F.col("replica").alias("holder"),
        F.col("offset").alias("gap"),
        segment.alias("rubble"),
    )
    finding = """CASE WHEN trusted IS NULL THEN 'unreadable' WHEN rubble IS NOT NULL THEN 'damaged'
        WHEN held IS NULL THEN 'missing' WHEN held.sha256 <> trusted.sha256 THEN 'altered' ELSE 'moved' END"""
    return mismatched.join(
        corrupt_segments, ["file_path", "holder", "gap"], "full"
    ).select(
        trees.name_of("holder").alias("replica"),
        "file_path",
        F.expr(finding).alias("finding"),
        *[
            F.coalesce("held", "rubble")[name].alias(name)
            for name in ("offset", "length")
        ],
        "trusted.record_id",
        "trusted.target_uri",
        trees.name_of("trusted.replica").alias("restore_from"),
        F.col("trusted.offset").alias("restore_offset"),
        F.col("trusted.length").alias("restore_length"),
    )
