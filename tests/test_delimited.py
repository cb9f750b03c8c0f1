"""Tests for reading delimited files with mixed encodings and headers."""

import io
from collections import Counter

import pytest

from scoreatlas.exam import ANALYSIS_COLUMNS, CANDIDATE_ID
from scoreatlas.operators.views import drop_table
from scoreatlas.plans import files as queries
from scoreatlas.plans.records_sql import TYPED_SUBSET
from scoreatlas.sources.delimited import profile_encodings, read_delimited
from scoreatlas.sources.folders import list_files
from scoreatlas.storage.versions import load_table
from tests.support.builders import write_files, write_tables
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
    query_duckdb_rows,
    read_stored_files,
    read_stored_rows,
)
from tests.support.plain_files import (
    parse_delimited_records,
    parse_fields,
    is_utf8,
    lines_of,
)


@pytest.fixture
def contents(data_dir):
    return read_stored_files(data_dir, "csv_files")


def reference_encoding_profile(path, content, head_lines=1000):
    def detect_charset(lines):
        return (
            "US-ASCII"
            if all(map(bytes.isascii, lines))
            else "UTF-8" if all(map(is_utf8, lines)) else "ISO-8859-1"
        )

    lines = io.BytesIO(content).readlines()
    return {
        "file_path": path,
        "n_lines": len(lines),
        "non_ascii_lines": sum(not line.isascii() for line in lines),
        "invalid_utf8_lines": sum(not is_utf8(line) for line in lines),
        "charset": detect_charset(lines),
        "head_charset": detect_charset(lines[:head_lines]),
    }


def test_records_match_a_whole_file_read(spark, data_dir, contents):
    assert_same_rows(
        collect_rows(queries.read_delimited(spark, data_dir)),
        parse_delimited_records(contents),
    )


def test_detects_file_encodings(spark, data_dir, contents):
    expected = [reference_encoding_profile(*file) for file in contents.items()]
    assert_same_rows(collect_rows(queries.profile_encodings(spark, data_dir)), expected)


def test_discovers_header_columns_and_schema_drift(spark, data_dir, contents):
    headers = {
        path: parse_fields(lines[0])
        for path in sorted(contents)
        if (lines := lines_of(contents[path]))
    }
    schemas = {path: tuple(map(str.lower, names)) for path, names in headers.items()}
    most_common = [schema for schema, _ in Counter(schemas.values()).most_common(1)]
    expected = [
        {
            "file_path": path,
            "column_no": column_no,
            "column_name": name,
            "drifted": schemas[path] not in most_common,
        }
        for path, names in headers.items()
        for column_no, name in enumerate(names, start=1)
    ]
    assert_same_rows(collect_rows(queries.discover_columns(spark, data_dir)), expected)


def test_quarantines_malformed_lines_idempotently(spark, data_dir, contents, tmp_path):
    expected = []
    for path, content in contents.items():
        header, *lines = lines_of(content) or [""]
        expected_fields = len(parse_fields(header))
        for line in lines:
            if (found_fields := len(parse_fields(line))) != expected_fields:
                mismatch = {
                    "expected_fields": expected_fields,
                    "found_fields": found_fields,
                    "reason": "short" if found_fields < expected_fields else "long",
                }
                expected.append({"file_path": path, "raw_line": line, **mismatch})
    for _ in range(2):
        queries.quarantine_malformed_lines(spark, data_dir, str(tmp_path))
    assert_same_rows(collect_rows(load_table(spark, str(tmp_path))), expected)


def test_ingest_casts_columns_and_is_idempotent(spark, data_dir, contents, tmp_path):
    records = parse_delimited_records(contents)
    for _ in range(2):
        queries.ingest_microdata(spark, data_dir, str(tmp_path / "tables"))
    stored = collect_rows(spark.table("candidates"))
    expected = query_duckdb_rows(
        TYPED_SUBSET,
        write_tables(tmp_path, microdata=select_columns(records, *ANALYSIS_COLUMNS)),
    )
    assert_same_rows(select_columns(stored, *ANALYSIS_COLUMNS), expected)
    assert_same_rows(
        select_columns(stored, "file_path"), select_columns(records, "file_path")
    )


def test_finds_duplicate_candidates(spark, data_dir, contents):
    delivered_at = {
        row["file_path"]: row["delivered_at"]
        for row in read_stored_rows(data_dir, "csv_files")
    }
    expected = [
        {
            CANDIDATE_ID: candidate_id,
            "n_records": len(rows),
            "n_files": len(group_rows(rows, "file_path")),
            "n_versions": len(group_rows(rows, *ANALYSIS_COLUMNS)),
            "latest_file": max(
                (delivered_at[row["file_path"]], row["file_path"]) for row in rows
            )[1],
        }
        for (candidate_id,), rows in group_rows(
            parse_delimited_records(contents), CANDIDATE_ID
        ).items()
        if candidate_id is not None and len(rows) > 1
    ]
    assert_same_rows(collect_rows(queries.duplicate_records(spark, data_dir)), expected)


@pytest.mark.parametrize("block_bytes", [1, 7, 64])
def test_results_are_independent_of_block_size(spark, tmp_path, block_bytes):
    text = (
        "\n\r\nNU_ANO;TX_OBSERVACAO\r\n1;a\r\n\r\n2;"
        + "longa " * 30
        + '\n3;"é;ç"\n\n4;último'
    )
    contents = {
        "_marked.csv": text.encode("utf-8-sig"),
        ".latin:1.csv": text.encode("latin-1"),
        "empty.gz": b"",
    }
    files_df = list_files(spark, write_files(tmp_path, contents))
    assert_same_rows(
        collect_rows(read_delimited(files_df, block_bytes=block_bytes)),
        parse_delimited_records(contents),
    )
    for head_lines in (6, 7):
        expected = [
            reference_encoding_profile(*file, head_lines) for file in contents.items()
        ]
        assert_same_rows(
            collect_rows(profile_encodings(files_df, head_lines, block_bytes)), expected
        )


def test_accepts_custom_columns_separator_and_charset(spark, tmp_path):
    files_df = list_files(
        spark, write_files(tmp_path, {"f.txt": 'b|A\n"x|y"|é\n1;2|3\n'.encode()})
    )
    records_df = read_delimited(
        files_df, ["a", "B"], separator="|", charset="ISO-8859-1", keep=[]
    )
    assert_same_rows(
        collect_rows(records_df), [{"a": "Ã©", "B": "x|y"}, {"a": "3", "B": "1;2"}]
    )


def reference_column_profile(contents):
    names, records = set(), []
    for header, *lines in filter(None, map(lines_of, contents.values())):
        file_columns = [name.lower() for name in parse_fields(header)]
        names |= set(file_columns) - {""}
        records += [
            dict(reversed(list(zip(file_columns, parse_fields(line)))))
            for line in lines
        ]
    for name in names:
        values = [record[name] for record in records if record.get(name)]
        min_max = min(values, default=None), max(values, default=None)
        yield name, len(values), len(records) - len(values), len(set(values)), *min_max


def test_raw_table_includes_all_source_columns(spark, data_dir, contents):
    assert sorted(queries.register_raw_table(spark, data_dir).collect()) == sorted(
        reference_column_profile(contents)
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        ["A;B\n"],
        [
            "a.b;`x`; Fields ;;A.B;file_path;place_0;it's\n1;2;3;4;5;6;7;8\n9",
            "ONLY;É\n",
            "é;`X`\n;b\n",
        ],
    ],
    ids=len,
)
def test_raw_table_supports_arbitrary_column_names_and_custom_sql(
    spark, tmp_path, texts
):
    contents = {
        f"{index}.csv": text.encode("latin-1") for index, text in enumerate(texts)
    }
    tables_dir = write_tables(
        tmp_path,
        csv_files=[
            {"file_path": path, "content": data} for path, data in contents.items()
        ],
    )
    assert sorted(queries.register_raw_table(spark, tables_dir).collect()) == sorted(
        reference_column_profile(contents)
    )
    count_df = queries.register_raw_table(
        spark, tables_dir, "SELECT count(*) FROM raw_records"
    )
    assert count_df.first()[0] == sum(
        len(lines_of(content)) - 1 for content in contents.values()
    )
    assert drop_table(spark, "raw_records") and not spark.catalog.tableExists(
        "raw_records"
    )
