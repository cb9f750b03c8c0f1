"""Read delimited text files with per-file charsets and headers.

Spark's CSV reader assumes one charset and one column order for all files. Here both are detected
per file and attached to the file's byte ranges *before* those are read, so a large file is split
across many tasks and no line is ever shuffled or joined. Python only fetches the bytes: validation,
decoding and splitting are Spark expressions.

Each record is one line. Double quotes may only enclose whole fields, and are escaped by doubling.
"""

import codecs
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreatlas.exam import RECORD_COLUMNS
from scoreatlas.sources.folders import estimate_task_count
from scoreatlas.storage.filesystem import Folder
from scoreatlas.storage.scratch import stage
from scoreatlas.tasks import batch_udf

ASCII = "US-ASCII"
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
BLOCK_BYTES = 2 << 20
MAX_COLUMNS = 10_000


def _read_line_range(
    folder: str, file_path: str, start: int, stop: int, starts_a_line: bool
) -> bytes:
    """Read the complete lines that start within a byte range."""
    with io.BufferedReader(Folder(folder).open(file_path)) as file:
        file.seek(start if starts_a_line else start - 1)
        if not starts_a_line:
            file.readline(stop - start + 1)
        block = file.read(stop - file.tell())
        return block + file.readline() if block and not block.endswith(b"\n") else block


def _split_into_blocks(
    files: DataFrame, start_sql: str, n_partitions: int, block_bytes: int
) -> DataFrame:
    """Split each file into one or more line-aligned ``block``s, starting at the byte offset ``start_sql``."""

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, buffered_bytes = [], 0
            ranges = batch.select(
                ["folder", "file_path", "start", "stop", "starts_a_line"]
            ).to_pylist()
            for end, byte_range in enumerate(ranges, start=1):
                blocks.append(_read_line_range(**byte_range))
                buffered_bytes += len(blocks[-1])
                if buffered_bytes >= block_bytes or end == len(ranges):
                    yield batch[end - len(blocks) : end].append_column(
                        "block", pa.array(blocks, pa.binary())
                    )
                    blocks, buffered_bytes = [], 0

    starts = F.expr(
        f"explode(sequence({start_sql}, greatest(n_bytes - 1, {start_sql}), {block_bytes}L))"
    )
    ranges = files.withColumn("start", starts).selectExpr(
        "*",
        f"least(start + {block_bytes}, n_bytes) AS stop",
        f"start = {start_sql} AS starts_a_line",
    )
    schema = ranges.withColumn("block", F.lit(None).cast("binary")).schema
    return ranges.repartition(n_partitions).mapInArrow(read_blocks, schema)


def _read_header(folder: str, file_path: str, charset: str) -> dict:
    """Return a file's first non-empty line, its lowercase form, and the byte offset where the records start."""
    with io.BufferedReader(Folder(folder).open(file_path)) as file:
        if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
            file.seek(0)
        for line in file:
            if text := line.replace(b"\r\n", b"\n").removesuffix(b"\n").decode(charset):
                return {
                    "written": text,
                    "folded": text.lower(),
                    "data_start": file.tell(),
                }
    return {}


def _read_headers(*columns: pa.Array) -> pa.Array:
    header_type = pa.struct(
        {"written": pa.string(), "folded": pa.string(), "data_start": pa.int64()}
    )
    return pa.array(
        [
            _read_header(*file)
            for file in zip(*(column.to_pylist() for column in columns))
        ],
        header_type,
    )


def split_fields(line_column: str, separator: str = ";") -> Column:
    """Split a line into unquoted fields. The slower quote-aware regex only runs on lines that contain a quote."""
    if len(separator) != 1 or separator.isalnum() or separator in '"\n':
        raise ValueError(f"Cannot use {separator!r} as a separator")
    escaped_sep = "\\" + separator
    field_pattern = rf'{escaped_sep}(?:"((?:[^"]++|"")*+)"(?={escaped_sep}|\z)|([^{escaped_sep}]*+))'
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(separator), line_column), field_pattern, "\n$1$2"
    )
    unquoted_fields = F.split(
        F.replace(F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"')), "\n"
    )
    return F.when(F.col(line_column).contains('"'), unquoted_fields).otherwise(
        F.split(line_column, escaped_sep)
    )


def _add_header_layouts(
    files: DataFrame,
    separator: str,
    charset: str | None,
    n_partitions: int,
    block_bytes: int,
) -> DataFrame:
    """Add ``charset``, ``header``, lowercase ``layout`` and ``data_start``, dropping files without a header."""
    if charset:
        with_charset = files.withColumn("charset", F.lit(charset))
    elif "charset" in files.columns:
        with_charset = files
    else:
        detected_charset = F.expr(
            f"IF(bool_and(is_valid_utf8(string(block))), '{UTF8}', '{LATIN1}') AS charset"
        )
        with_charset = (
            _split_into_blocks(files, "0L", n_partitions, block_bytes)
            .groupBy(*files.columns)
            .agg(detected_charset)
        )
    read_header = batch_udf(
        _read_headers, "written string, folded string, data_start bigint"
    )
    with_header = with_charset.repartition(n_partitions).withColumn(
        "first", read_header("folder", "file_path", "charset")
    )
    return with_header.filter("first.written IS NOT NULL").select(
        *with_charset.columns,
        split_fields("first.written", separator).alias("header"),
        split_fields("first.folded", separator).alias("layout"),
        "first.data_start",
    )


def _read_data_lines(
    layouts: DataFrame, separator: str, n_partitions: int, block_bytes: int
) -> DataFrame:
    """Return one row per non-empty ``line`` after the header, with its parsed ``fields``."""
    lines = F.expr(
        r"explode(split(replace(decode(block, charset), '\r\n', '\n'), '\n')) AS line"
    )
    blocks = _split_into_blocks(layouts, "data_start", n_partitions, block_bytes)
    records = blocks.select(*layouts.columns, lines).filter("line <> ''")
    # explode blocks predicate pushdown. With a plain projection, each pushed-down filter would split the line again.
    return records.withColumn(
        "fields", F.explode(F.array(split_fields("line", separator)))
    )


def _parse_records(
    layouts: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    separator: str,
    n_partitions: int,
    block_bytes: int,
) -> DataFrame:
    index_columns = {
        f"place_{i}": F.array_position("layout", name.lower()).cast("int") - 1
        for i, name in enumerate(columns)
    }
    lines = _read_data_lines(
        layouts.withColumns(index_columns).drop("header", "layout"),
        separator,
        n_partitions,
        block_bytes,
    )
    values = [
        F.expr(f"nullif(get(fields, {index_column}), '')").alias(name)
        for index_column, name in zip(index_columns, columns)
    ]
    return lines.select(*keep, *values)


def read_delimited(
    files: DataFrame,
    columns: Sequence[str] = RECORD_COLUMNS,
    separator: str = ";",
    charset: str | None = None,
    keep: Sequence[str] = ("file_path",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the files in a file table, returning the file columns in ``keep`` followed by ``columns`` as strings.

    Columns are matched case-insensitively against each file's header. Empty fields, missing fields and absent
    columns are null. A file is decoded as UTF-8 if all of it is valid UTF-8, otherwise as ISO-8859-1. Providing
    ``charset``, as an argument or as a column of the file table, skips the detection pass.
    """
    n_partitions = estimate_task_count(files)
    layouts = _add_header_layouts(files, separator, charset, n_partitions, block_bytes)
    return _parse_records(layouts, columns, keep, separator, n_partitions, block_bytes)


def read_all_columns(
    files: DataFrame,
    separator: str = ";",
    charset: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like :func:`read_delimited`, but return a column for every non-empty name in any header, lowercased.

    Columns are ordered by their earliest position in any header. Finding more than ``MAX_COLUMNS`` raises
    ``ValueError``, as it indicates that files were delivered without a header.
    """
    n_partitions = estimate_task_count(files)
    layouts = stage(
        _add_header_layouts(files, separator, charset, n_partitions, block_bytes)
    )
    header_names = layouts.selectExpr("posexplode(layout) AS (place, name)").filter(
        "name <> ''"
    )
    columns = (
        header_names.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
        .head(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"The headers name more than {MAX_COLUMNS} columns")
    return _parse_records(
        layouts,
        [column.name for column in columns],
        (),
        separator,
        n_partitions,
        block_bytes,
    )


def find_malformed_lines(
    files: DataFrame,
    separator: str = ";",
    charset: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the data lines that have fewer or more fields than their file's header."""
    n_partitions = estimate_task_count(files)
    layouts = _add_header_layouts(
        files, separator, charset, n_partitions, block_bytes
    ).withColumn("expected_fields", F.size("header"))
    lines = _read_data_lines(
        layouts.drop("header", "layout"), separator, n_partitions, block_bytes
    )
    return lines.filter("size(fields) <> expected_fields").selectExpr(
        "file_path",
        "line AS raw_line",
        "expected_fields",
        "size(fields) AS found_fields",
        "IF(size(fields) < expected_fields, 'short', 'long') AS reason",
    )


def discover_columns(
    files: DataFrame,
    separator: str = ";",
    charset: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """List each file's header columns, with ``drifted`` flagging schema drift from the most common layout."""
    layouts = _add_header_layouts(
        files, separator, charset, estimate_task_count(files), block_bytes
    )
    layouts = stage(layouts.select("file_path", "header", "layout"))
    layout_counts = layouts.groupBy("layout").agg(
        F.count("*").alias("n_files"), F.min("file_path").alias("first_file")
    )
    most_common_layout = (
        layout_counts.orderBy(F.desc("n_files"), "first_file")
        .limit(1)
        .selectExpr("layout AS usual")
        .scalar()
    )
    header_names = layouts.withColumn(
        "drifted", F.col("layout") != most_common_layout
    ).selectExpr(
        "file_path", "posexplode(header) AS (position, column_name)", "drifted"
    )
    return header_names.selectExpr(
        "file_path", "position + 1 AS column_no", "column_name", "drifted"
    )


def profile_encodings(
    files: DataFrame, head_lines: int = 1000, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each file's line counts, ``charset``, and the ``head_charset`` inferred from its first lines only."""
    # ISO-8859-1 maps every byte to a character, so it can decode any file for line splitting.
    split_blocks = _split_into_blocks(
        files, "0L", estimate_task_count(files), block_bytes
    ).selectExpr(
        "file_path", "start", rf"split(decode(block, '{LATIN1}'), '\n') AS parts"
    )
    lines = split_blocks.selectExpr(
        "file_path",
        "start",
        "posexplode_outer(slice(parts, 1, size(parts) - int(element_at(parts, -1) = ''))) AS (i, line)",
    ).selectExpr(
        "*",
        "octet_length(line) > length(line) AS non_ascii",
        f"non_ascii AND NOT is_valid_utf8(string(encode(line, '{LATIN1}'))) AS invalid_utf8",
    )
    flags = ("non_ascii", "invalid_utf8")
    block_stats = lines.groupBy("file_path", "start").agg(
        F.count("line").alias("n_lines"),
        *[F.count_if(flag).alias(f"{flag}_lines") for flag in flags],
        *[F.expr(f"min(i) FILTER (WHERE {flag}) AS first_{flag}") for flag in flags],
    )
    line_offset = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("start")
    ) - F.col("n_lines")

    def infer_charset(line_condition: str) -> Column:
        has_invalid_utf8, has_non_ascii = (
            f"min(lines_before + first_{flag}) {line_condition}"
            for flag in reversed(flags)
        )
        return F.expr(
            f"CASE WHEN {has_invalid_utf8} THEN '{LATIN1}' WHEN {has_non_ascii} THEN '{UTF8}' ELSE '{ASCII}' END"
        )

    return (
        block_stats.withColumn("lines_before", line_offset)
        .groupBy("file_path")
        .agg(
            *[
                F.sum(f"{prefix}_lines").alias(f"{prefix}_lines")
                for prefix in ("n", *flags)
            ],
            infer_charset("IS NOT NULL").alias("charset"),
            infer_charset(f"< {head_lines}").alias("head_charset"),
        )
    )
