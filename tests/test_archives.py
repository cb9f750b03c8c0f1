"""Tests for extracting archives into a single directory."""

import hashlib
import io
import os
import zipfile

from scoreatlas.plans import files as queries
from scoreatlas.sources.archives import extract_archives, unpack_archives
from scoreatlas.sources.folders import list_files
from scoreatlas.storage.versions import require_version
from tests.support.builders import make_zip, read_files, write_files
from tests.support.compare import assert_same_rows, collect_rows, read_stored_rows
from tests.support.plain_files import unpack


def read_published_files(output_dir):
    return read_files(require_version(str(output_dir)).path)


def test_manifest_and_files_match_extraction_in_delivery_order(
    spark, data_dir, tmp_path
):
    expected_manifest, expected_files = unpack(
        read_stored_rows(data_dir, "zip_archives")
    )
    assert_same_rows(
        collect_rows(
            queries.extract_archives(spark, data_dir, str(tmp_path / "target"))
        ),
        expected_manifest,
    )
    assert (
        read_published_files(tmp_path / "target") == expected_files
        and len(read_files(tmp_path)) == len(expected_files) + 1
    )


def test_rerun_after_interruption_leaves_no_partial_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "inbox",
        {"a.zip": make_zip(("d/one.csv", b"1" * 100), ("two.csv", b"2"))},
    )
    stale_files = {
        f".{hashlib.sha256(b'd/one.csv').hexdigest()}.draft": b"111",
        "two.csv": b"an older, longer copy",
    }
    target_dir = write_files(tmp_path / "target", stale_files)
    unpack_archives(list_files(spark, input_dir), target_dir)
    assert read_files(target_dir) == {"d/one.csv": b"1" * 100, "two.csv": b"2"}


def test_last_modified_archive_takes_precedence_without_inventory(spark, tmp_path):
    zip64_buffer = io.BytesIO()
    with zipfile.ZipFile(zip64_buffer, "w") as archive, archive.open(
        "x", "w", force_zip64=True
    ) as member:
        member.write(b"newer")
    input_dir = write_files(
        tmp_path / "inbox",
        {"a.zip": zip64_buffer.getvalue(), "b.zip": make_zip(("x", b"older"))},
    )
    os.utime(f"{input_dir}/b.zip", (1, 1))
    extract_archives(list_files(spark, input_dir), str(tmp_path / "target"))
    assert read_published_files(tmp_path / "target") == {"x": b"newer"}


def test_corruption_at_any_byte_does_not_fail_job(spark, tmp_path):
    # Generate synthetic corrupt archives by flipping one byte at a time.
    valid_zip = make_zip(("a.csv", b"abc" * 50))
    corrupt_zips = {
        f"{i}.zip": valid_zip[:i] + bytes([valid_zip[i] ^ 0xFF]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
    }
    manifest = collect_rows(
        extract_archives(
            list_files(spark, write_files(tmp_path / "inbox", corrupt_zips)),
            str(tmp_path / "target"),
        )
    )
    assert {row["sha256"] for row in manifest} == {
        None,
        hashlib.sha256(b"abc" * 50).hexdigest(),
    }
    assert read_published_files(tmp_path / "target") == {"a.csv": b"abc" * 50}


def test_reused_output_with_path_collisions_contains_only_written_members(
    spark, tmp_path
):
    previous_input_dir = write_files(
        tmp_path / "earlier", {"a.zip": make_zip(("stale.csv", b"0"))}
    )
    first_zip = make_zip(
        ("DADOS/2021/x.csv", b"1"), ("x.csv", b"2"), ("a//b", b"3"), ("a/./b", b"4")
    )
    second_zip = make_zip(("DADOS", b"5"), ("./x.csv", b"6"), (".", b"7"))
    input_dir = write_files(
        tmp_path / "inbox", {"1.zip": first_zip, "2.zip": second_zip}
    )
    for folder in (previous_input_dir, input_dir):
        manifest_df = extract_archives(
            list_files(spark, folder), str(tmp_path / "target")
        )
    statuses = dict(manifest_df.select("member", "status").collect())
    assert read_published_files(tmp_path / "target") == {
        "DADOS/2021/x.csv": b"1",
        "x.csv": b"6",
        "a/b": b"4",
    }
    assert statuses == {
        **dict.fromkeys(["DADOS/2021/x.csv", "./x.csv", "a/./b"], "written"),
        **dict.fromkeys(["DADOS", "x.csv", "a//b", "."], "overwritten"),
    }


def test_detects_member_charset_during_validation(spark, tmp_path):
    members = {
        "straddling": ("x" + "é" * 600_000).encode(),
        "late": b"x" * (1 << 21) + b"\xe9",
        "empty": b"",
    }
    input_dir = write_files(tmp_path / "inbox", {"a.zip": make_zip(*members.items())})
    charsets_df = unpack_archives(
        list_files(spark, input_dir), str(tmp_path / "target")
    ).select("member", "charset")
    assert dict(charsets_df.collect()) == {
        "straddling": "UTF-8",
        "late": "ISO-8859-1",
        "empty": "UTF-8",
    }
