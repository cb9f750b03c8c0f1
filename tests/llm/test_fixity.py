"""Tests for WARC round trips and fixity checks. All pages and archive corruption are synthetic."""

import gzip
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from scoreatlas.llm.fixity import (
    build_merkle_trees,
    compare_roots,
    locate_corruption,
    find_mismatched_leaves,
)
from scoreatlas.llm.warc import scan_warc, write_warc
from scoreatlas.sources.folders import list_files
from scoreatlas.storage.filesystem import get_uri_path
from tests.llm.corpus import random_text, collect_tuples, with_conflicting_columns
from tests.support.builders import write_files

NOON = datetime(2020, 2, 3, 12, tzinfo=UTC)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "page_id bigint, url string, html string"
        ).repartition(2)
    )


def make_warc_record(record_id, body=None):
    body = (body or random_text(record_id, 30)).encode()
    return (
        b"WARC/1.0\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (record_id, len(body), body)
    )


def build_test_trees(spark, folder, **replicas):
    files = {
        name: list_files(spark, write_files(folder / name, content))
        for name, content in replicas.items()
    }
    return build_merkle_trees(files, range_bytes=1000, fan_out=4, height=3)


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip_regardless_of_split_size(spark, tmp_path, compress):
    rows = [(n, f"http://a.example/{n}", random_text(n, 50)) for n in range(60)]
    rows += [
        rows[0],
        (None, "http://é.example/", "é\r\n\r\nWARC/1.1\r\n\r\n"),
        (70, "x:y", random_text(0, 100_000)),
    ]
    pages_df = make_pages_df(spark, [*rows, (71, None, None), (72, "a b\r\n", "")])
    files = write_warc(pages_df, str(tmp_path), NOON, compress, file_bytes=4000)
    expected = [(True, url, html.encode()) for _, url, html in rows]
    expected += [(True, "about:blank", b""), (True, "a%20b%0D%0A", b"")]
    for split_bytes in (1 << 30, 1500):
        records_df = scan_warc(files, with_blocks=True, split_bytes=split_bytes)
        assert Counter(
            collect_tuples(records_df, "sound", "target_uri", "block")
        ) == Counter(expected)

    archives = [
        Path(get_uri_path(folder), name).read_bytes()
        for folder, name in collect_tuples(files, "folder", "file_path")
    ]
    content = gzip.decompress(b"".join(archives)) if compress else b"".join(archives)
    assert len(archives) > 2 and content.count(
        b"\r\nWARC-Date: 2020-02-03T12:00:00Z\r\n"
    ) == len(expected)


def test_block_with_digest_mismatch_is_unreadable(spark, tmp_path):
    # The digest is the Base32-encoded SHA-1 of an empty block.
    header = b"WARC/1.0\r\nWARC-Block-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\nContent-Length: %d\r\n\r\n"
    records = [
        header % 0 + b"\r\n\r\n",
        header % 1 + b"x\r\n\r\n",
        make_warc_record(1),
        header % 10**15,
    ]
    files = list_files(
        spark, write_files(tmp_path, {"a.warc": b"".join(records), "empty.warc": b""})
    )
    actual = [
        row[1:]
        for row in sorted(collect_tuples(scan_warc(files), "offset", "length", "sound"))
    ]
    assert actual == list(zip(map(len, records), [True, False, True, False]))


def test_bit_flip_is_traced_to_record_through_single_merkle_branch(spark, tmp_path):
    members = [gzip.compress(make_warc_record(n), mtime=0) for n in range(300)]
    intact = b"".join(members)
    offset = sum(map(len, members[:200]))
    corrupt = bytearray(intact)
    corrupt[offset + 40] ^= 4
    trees = build_test_trees(
        spark,
        tmp_path,
        east={"a.warc.gz": corrupt, "b.warc.gz": intact},
        west={"a.warc.gz": intact, "b.warc.gz": intact},
    )

    roots = {
        name: (roots_match, dict(hashes))
        for name, roots_match, hashes in collect_tuples(compare_roots(trees))
    }
    root_hash = roots["a.warc.gz"][1]["west"]
    assert not roots["a.warc.gz"][0] and roots["b.warc.gz"] == (
        True,
        {"east": root_hash, "west": root_hash},
    )
    mismatches = {
        (name, pos // 1000)
        for name, pos in collect_tuples(
            find_mismatched_leaves(trees), "file_path", "offset"
        )
    }
    assert mismatches == {("a.warc.gz", offset // 1000)}
    byte_range = offset, len(members[200])
    assert collect_tuples(locate_corruption(trees)) == [
        (
            "east",
            "a.warc.gz",
            "damaged",
            *byte_range,
            "<urn:x:200>",
            None,
            "west",
            *byte_range,
        )
    ]


def test_majority_vote_classifies_each_corruption_type(spark, tmp_path):
    records = [make_warc_record(n) for n in (0, 1, 1, 2, 3)]
    corrupt = {
        "altered.warc": [make_warc_record(0, random_text(0, 30).upper()), *records[1:]],
        "cut.warc": [*records[:3], records[3][:-9]],
        "inserted.warc": [*records[:4], b"junk", records[4]],
        "emptied.warc": [],
        "sound.warc": records,
    }
    intact = dict.fromkeys(corrupt, b"".join(records)) | {
        "lost.warc": records[0],
        "emptied.warc": records[0],
    }
    trees = build_test_trees(
        spark,
        tmp_path,
        a={name: b"".join(parts) for name, parts in corrupt.items()},
        b=intact,
        c=intact,
    )
    assert sorted(
        collect_tuples(
            locate_corruption(trees),
            "replica",
            "file_path",
            "finding",
            "record_id",
            "restore_from",
        )
    ) == [
        ("a", "altered.warc", "altered", "<urn:x:0>", "b"),
        ("a", "cut.warc", "damaged", "<urn:x:2>", "b"),
        ("a", "cut.warc", "missing", "<urn:x:3>", "b"),
        ("a", "emptied.warc", "missing", "<urn:x:0>", "b"),
        ("a", "inserted.warc", "moved", "<urn:x:3>", "b"),
        ("a", "inserted.warc", "unreadable", None, None),
        ("a", "lost.warc", "missing", "<urn:x:0>", "b"),
    ]


def test_empty_input_produces_no_files_or_findings(spark, tmp_path):
    files = write_warc(make_pages_df(spark, []), str(tmp_path), NOON)
    assert (
        collect_tuples(files) == []
        and collect_tuples(
            locate_corruption(build_merkle_trees({"a": files, "b": files}, height=1))
        )
        == []
    )
