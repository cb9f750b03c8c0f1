"""Tests for the shared scratch folder and versioned outputs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from scoreatlas.jobs.steps import run_concurrently
from scoreatlas.storage.filesystem import Folder, get_uri_path, qualify_path
from scoreatlas.storage.scratch import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    stage,
    workspace,
)
from scoreatlas.storage.versions import (
    get_current_version,
    new_part,
    new_version,
    list_superseded_versions,
)


def test_staged_tables_are_written_to_configured_folder(spark):
    file, *_ = stage(spark.range(1)).inputFiles()
    assert get_uri_path(file).startswith(spark.conf.get(SHARED_FOLDER_SETTING))


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_workspace_cleans_up_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with workspace(spark):
        workspace_files = stage(outer_df).inputFiles()
    assert not any(Path(get_uri_path(file)).exists() for file in workspace_files)
    assert outer_df.count() == 3


def test_version_is_visible_only_after_commit(tmp_path):
    folder = str(tmp_path)

    def publish(**metadata):
        with new_version(folder, **metadata) as path:
            Folder(path).write("data", b"x")
        return get_current_version(folder)

    first, second = publish(), publish()
    with pytest.raises(InterruptedError), new_version(folder):
        raise InterruptedError
    assert get_current_version(folder) == second
    publish(builds_on=[first.name])
    assert list_superseded_versions(folder) == [second.path]


@pytest.mark.parametrize("name", ["../out", "a/../../out", "/out"])
def test_folder_write_rejects_path_traversal(tmp_path, name):
    with pytest.raises(ValueError, match="outside"):
        Folder(str(tmp_path / "inner")).write(name, b"x")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "uri",
    [
        "/a/b 50%#1",
        "file:/a/b 50%#1/",
        "file:///a//b 50%#1",
        "hdfs://name:8020/a/b 50%#1",
    ],
)
def test_get_uri_path_preserves_special_characters(uri):
    assert get_uri_path(uri) == "/a/b 50%#1"


def test_path_without_scheme_resolves_to_default_filesystem(spark):
    assert qualify_path("out") == str(Path("out").absolute())
    spark.conf.set("fs.defaultFS", "hdfs://name:8020/")
    try:
        assert [qualify_path(path) for path in ("/data/out", "s3a://b/c")] == [
            "hdfs://name:8020/data/out",
            "s3a://b/c",
        ]
        assert run_concurrently(spark, lambda: qualify_path("/in")) == [
            "hdfs://name:8020/in"
        ]
        with pytest.raises(ValueError, match="absolute path"):
            get_current_version("out")
    finally:
        spark.conf.unset("fs.defaultFS")


def test_compaction_bounds_part_count_and_write_amplification(tmp_path):
    folder, bytes_written = f"file:{tmp_path}", 0
    for part_no in range(200):
        with new_part(folder) as (path, parts_to_merge):
            content = b"".join(
                Folder(part).read("data") for part in parts_to_merge
            ) + bytes([part_no])
            Folder(path).write("data", content)
        bytes_written += len(content)
        assert len(get_current_version(folder).parts) <= 16
    parts = get_current_version(folder).parts
    assert (
        b"".join(Folder(part).read("data") for part in parts) == bytes(range(200))
        and bytes_written <= 3 * 200
    )
    assert len(set(list_superseded_versions(folder)) - set(parts)) == 200 - len(parts)
