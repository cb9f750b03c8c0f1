"""Exact Jaccard self-join on word shingles, computed as a blocked sparse product of the incidence matrix with itself.

1. Drop shingles that occur in only one document, and rows left with too few shingles for their size.
2. Deduplicate rows, sort them to co-locate similar ones, and split them into blocks of bounded size.
3. Probe another block with a row only if the set sizes on both sides allow a match. Prefix filtering (Xiao et al.,
   2008) considers only the row's rarest columns, so boilerplate shared by many documents generates no candidates.
4. Multiply each block by its probe rows, and keep the pairs whose overlap meets the bound for their two sizes.

A large cluster of near-duplicates spans many blocks and tasks. Its links (matching pairs) are never materialized:
a task emits only per-row link counts and connectivity. Counting all links requires dense products that are quadratic
in the cluster's distinct rows. When only components are needed, rows known to be connected are not compared.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreatlas.llm.block_product import LINKS_SCHEMA, multiply_tiles
from scoreatlas.llm.bloom import build_bloom_filter
from scoreatlas.llm.incidence import build_incidence_matrix
from scoreatlas.llm.skew import join_salted, get_shuffle_partitions
from scoreatlas.llm.tables import doc_id, row_struct
from scoreatlas.llm.words import WORD_PATTERN
from scoreatlas.operators.graph import connected_components
from scoreatlas.operators.ranking import with_running_totals, top_k_per_group
from scoreatlas.storage.scratch import new_scratch_path, stage, workspace, write_table

_NO_COMPONENT = -1
# A column is hot if it occurs in row prefixes in more than this many blocks, which suggests a large cluster.
_HOT_COLUMN_BLOCKS = 8


class BlockingConfig(NamedTuple):
    """Limits on how much data a task holds in memory at once. These do not affect the result."""

    # Bytes of text per row stripe and per column band. Larger values make the first shuffle more compact.
    stripe_bytes: int = 4 << 20
    band_bytes: int = 12 << 20
    block_rows: int = 1 << 13
    block_entries: int = 1 << 20
    panel_rows: int = 512
    # A block with more probe rows than this is multiplied across several tasks.
    visitors: int = 1 << 14


def _deduplicate_patterns(matrix: DataFrame) -> DataFrame:
    """Return one ``node`` per pattern, with its document count (``weight``) and its ``first`` document."""
    return matrix.groupBy("pattern", "anchor", "n_shingles", "n_shared").agg(
        F.min("node").alias("node"),
        F.count("*").alias("weight"),
        F.min(
            F.struct(
                F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash", "node"
            )
        ).alias("first"),
    )


def _assign_blocks(rows: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Assign each row a ``slot`` and a ``block``, keeping each known component (``crowd``) contiguous."""
    cost = F.greatest("n_shared", F.lit(blocking.block_entries // blocking.block_rows))
    ordered = with_running_totals(
        rows,
        [],
        ["crowd", "anchor", "n_shingles", "node"],
        {"rows": F.lit(1), "cost": cost},
    )
    block = f"cost_before div {blocking.block_entries} AS block"
    return stage(ordered.selectExpr(*rows.columns, block, "rows_before AS slot"))


def _build_prefix_masks(
    matrix: DataFrame, rows: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build a bit ``mask`` of the rows with each ``column`` in their prefix, per block and 64-slot group (``team``)."""
    p, q = threshold.as_integer_ratio()
    prefixes = matrix.selectExpr(
        "node",
        f"slice(columns, 1, n_shared - ({p} * n_shingles - 1) div {q}) AS rarest",
    )
    entries = rows.join(prefixes, "node").select(
        "*", F.posexplode("rarest").alias("passed", "column")
    )
    # Positional filter: if this is two rows' first common column, they can overlap only from this position onward.
    max_match_size = f"(n_shared - passed) * {p + q} div {p} - n_shingles"
    masks = entries.groupBy(
        "column", "block", F.expr("slot div 64 AS team"), "crowd"
    ).agg(
        F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS int))) AS mask"),
        F.expr("min(n_shingles) AS size"),
        F.expr(f"max({max_match_size}) AS reach"),
    )
    return stage(masks)


def _group_masks_by_block(masks: DataFrame) -> DataFrame:
    """Aggregate the prefix masks' size bounds by column, component and target block (``host``)."""
    return masks.groupBy(
        "column", F.col("crowd").alias("host_crowd"), F.col("block").alias("host")
    ).agg(F.min("size").alias("host_size"), F.max("reach").alias("host_reach"))


def _as_visits(meetings: DataFrame) -> DataFrame:
    """Filter candidate pairs by size bounds, and merge them into one probe ``mask`` per slot group and target block."""
    compatible = meetings.filter("size <= host_reach AND host_size <= reach")
    return stage(
        compatible.groupBy("block", "team", "host").agg(F.bit_or("mask").alias("mask"))
    )


def _all_candidate_probes(masks: DataFrame) -> DataFrame:
    """Return every probe that could find a link, excluding links within a known component."""
    # Join at component level first, so a slot group is never paired with the blocks of its own component.
    join_key = F.struct("column", "host_crowd").alias("party")
    block_ranges = masks.groupBy("column", F.col("crowd").alias("host_crowd")).agg(
        F.min("block").alias("first_host"), F.max("block").alias("last_host")
    )
    probe_masks = (
        masks.join(block_ranges, "column")
        .filter(
            f"(crowd <> host_crowd OR crowd = {_NO_COMPONENT}) AND (block <> first_host OR block <> last_host)"
        )
        .select(join_key, "block", "team", "mask", "size", "reach")
    )
    candidates = join_salted(
        stage(probe_masks),
        _group_masks_by_block(masks).withColumn("party", join_key),
        "party",
        F.xxhash64("team"),
    )
    # Alternate the probe direction by parity, so each block of a large cluster is probed by half of the others.
    return _as_visits(
        candidates.filter("block <> host AND (block < host) = ((block + host) % 2 = 0)")
    )


def _hot_column_probes(masks: DataFrame) -> DataFrame:
    """Probe only the preceding block in each hot column. This chain is enough to connect most of a large cluster."""
    window = Window.partitionBy("column")
    chained = _group_masks_by_block(masks).withColumns(
        {
            "block": F.lead("host").over(window.orderBy("host")),
            "n_blocks": F.count("*").over(window),
        }
    )
    return _as_visits(
        masks.join(
            chained.filter(F.col("n_blocks") > _HOT_COLUMN_BLOCKS), ["column", "block"]
        )
    )


def _multiply_blocks(
    matrix: DataFrame,
    rows: DataFrame,
    probes: DataFrame,
    threshold: Fraction,
    blocking: BlockingConfig,
) -> DataFrame:
    """Shuffle each row to its own block and those it probes, then multiply each block by bounded chunks of probes."""
    chunk_counts = probes.groupBy("host").agg(
        F.expr(f"ceil(sum(bit_count(mask)) / {blocking.visitors}) AS n_turns")
    )
    probe_rows = (
        rows.withColumn("team", F.expr("slot div 64"))
        .join(probes.join(chunk_counts, "host"), ["block", "team"])
        .filter("getbit(mask, CAST(slot % 64 AS int)) = 1")
        .selectExpr(
            "node",
            "slot",
            "weight",
            "host",
            "pmod(xxhash64(node), n_turns) AS turn",
            "1 AS visiting",
        )
    )
    build_rows = (
        rows.withColumnRenamed("block", "host")
        .join(chunk_counts, "host", "left")
        .selectExpr(
            "node",
            "slot",
            "weight",
            "host",
            "explode(sequence(0, coalesce(n_turns, 1) - 1))",
            "0",
        )
    )
    tiles = probe_rows.union(build_rows).withColumn(
        "tile", F.expr("shiftleft(host, 24) + turn")
    )
    tile_rows = tiles.join(matrix.select("node", "n_shingles", "columns"), "node")
    partitioned = tile_rows.repartition(get_shuffle_partitions(rows), "tile")
    ordered = partitioned.sortWithinPartitions("tile", "visiting", "slot")
    return stage(
        ordered.mapInArrow(
            lambda batches: multiply_tiles(batches, threshold, blocking.panel_rows),
            LINKS_SCHEMA,
        )
    )


def _find_links(
    matrix: DataFrame,
    rows: DataFrame,
    threshold: Fraction,
    blocking: BlockingConfig,
    count_all: bool,
) -> DataFrame:
    """Find all links or, if ``count_all`` is false, enough of them to produce the same connected components."""
    masks = _build_prefix_masks(matrix, rows, threshold)
    if count_all or (hot_probes := _hot_column_probes(masks)).isEmpty():
        return _multiply_blocks(
            matrix, rows, _all_candidate_probes(masks), threshold, blocking
        )
    hot_rows = rows.join(
        hot_probes.selectExpr("explode(array(block, host)) AS block").distinct(),
        "block",
        "left_semi",
    )
    initial_links = _multiply_blocks(matrix, hot_rows, hot_probes, threshold, blocking)
    # Rows connected in the first pass form a known component and need not be compared with each other again.
    components = _find_components(initial_links).toDF("node", "crowd")
    large_components = (
        components.groupBy("crowd").count().filter(F.col("count") > blocking.panel_rows)
    )
    rows = rows.drop("crowd", "block", "slot").join(
        components.join(large_components, "crowd", "left_semi"), "node", "left"
    )
    rows = _assign_blocks(rows.fillna(_NO_COMPONENT, "crowd"), blocking)
    return initial_links.union(
        _multiply_blocks(
            matrix,
            rows,
            _all_candidate_probes(_build_prefix_masks(matrix, rows, threshold)),
            threshold,
            blocking,
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.filter("node <> root").select("node", "root").distinct()
    )


def _summarize_linked_patterns(
    rows: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each linked pattern's per-document link count, component representative (``leader``) and component size."""
    p, q = threshold.as_integer_ratio()
    intra_pattern_links = (
        f"IF({q} * n_shared >= {p} * (2 * n_shingles - n_shared), weight - 1, 0)"
    )
    linked = stage(
        rows.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .withColumn("n_links", F.expr(f"coalesce(n_links, 0) + {intra_pattern_links}"))
        .filter("n_links > 0")
        .join(_find_components(links), "node", "left")
        .selectExpr(
            "pattern",
            "weight",
            "first",
            "n_links",
            "coalesce(component, node) AS component",
        )
    )
    components = linked.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("weight").alias("component_size")
    )
    joined = join_salted(linked, components, "component", F.xxhash64("pattern"))
    return joined.select("pattern", "n_links", "leader", "component_size")


def _similarity_join(
    docs: DataFrame,
    width: int,
    threshold: float,
    blocking: BlockingConfig,
    count_all: bool,
) -> DataFrame:
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    output_path = new_scratch_path(docs.sparkSession, "similar")
    with workspace(docs.sparkSession):
        full_matrix = build_incidence_matrix(
            docs, width, min_jaccard, blocking.stripe_bytes, blocking.band_bytes
        )
        full_matrix = stage(full_matrix, compression="zstd")
        matrix = full_matrix.filter("n_shared > 0")
        rows = _assign_blocks(
            _deduplicate_patterns(matrix).withColumn("crowd", F.lit(_NO_COMPONENT)),
            blocking,
        )
        patterns = _summarize_linked_patterns(
            rows,
            _find_links(matrix, rows, min_jaccard, blocking, count_all),
            min_jaccard,
        )
        joined = join_salted(matrix, patterns, "pattern", F.xxhash64("node"), "left")
        documents = joined.unionByName(
            full_matrix.filter("n_shared = 0"), allowMissingColumns=True
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(leader.doc_id, doc_id) AS component_id",
            "coalesce(component_size, 1) AS component_size",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader.node = node, true) AS kept",
            "text_hash",
        )
        return write_table(documents, output_path)


def find_similar(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``, ``n_links`` and ``kept`` per document.

    Each document is represented by its distinct ``width``-word shingles, with ASCII letters lowercased; a shorter
    text is a single shingle. Shingles are compared by hash. Two documents are linked if their Jaccard similarity is
    at least ``threshold``. ``component_id`` is the smallest id in the component; one row with that id is ``kept``.

    Null texts and texts without words have no shingles and no links. Duplicate rows are linked like any other
    identical texts. ``component_id`` is null only if every ``doc_id`` in the component is null. Extra columns are
    ignored, and empty input produces empty output.
    """
    return _similarity_join(docs, width, threshold, blocking, count_all=True).drop(
        "text_hash"
    )


def drop_similar(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return the rows :func:`find_similar` keeps, with all columns. Only texts that may be dropped are shuffled."""
    flagged = _similarity_join(
        docs, width, threshold, blocking, count_all=False
    ).withColumnRenamed("text_hash", "hash")
    key = F.struct("doc_id", "hash").alias("key")
    drop_keys = (
        flagged.filter("n_links > 0")
        .groupBy(key)
        .agg(F.max("kept").alias("kept"))
        .filter("NOT kept")
    )

    # Texts without words have no links, so they get a null hash and are retained even if the row is duplicated.
    text_hash = F.when(F.col("text").rlike(WORD_PATTERN), F.xxhash64("text"))
    rows = docs.select(row_struct(), doc_id(), text_hash.alias("hash"))
    candidates, passthrough = build_bloom_filter(flagged.filter("NOT kept")).split(rows)
    deduplicated = top_k_per_group(
        candidates.select("row", key), ["key"], ["key"], 1
    ).join(drop_keys, "key", "left_anti")
    return deduplicated.select("row").union(passthrough.select("row")).select("row.*")
