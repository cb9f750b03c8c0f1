"""Versioned outputs with atomic commits.

An output folder holds one subfolder per run and a pointer file, ``CURRENT``, that names the current
version. A run writes its subfolder first and the pointer last, so readers see either the old output or the
new one even if the run is interrupted, and a job can read the table it is replacing. Nothing is deleted
here: a retention job can use :func:`list_superseded_versions` to find versions that are safe to remove.
Each output supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scoreatlas.storage.filesystem import Folder, qualify_path
from scoreatlas.storage.scratch import write_table

POINTER = "CURRENT"
# Number of parts in one tier that are compacted into a single part in the next tier.
FAN_IN = 8


class Version(NamedTuple):
    """A committed snapshot of an output, with writer-supplied metadata in ``notes``."""

    number: int
    name: str
    path: str
    notes: dict[str, Any]

    @property
    def parts(self) -> list[str]:
        """The paths of the versions this one depends on, oldest first, followed by its own path."""
        return [
            self.path.removesuffix(self.name) + name
            for name in (*self.notes.get("builds_on", ()), self.name)
        ]


def get_current_version(folder: str) -> Version | None:
    """Return the current version, or ``None`` if nothing has been published yet."""
    folder = qualify_path(folder)
    output_folder = Folder(folder)
    if not output_folder.exists(POINTER):
        return None
    pointer = json.loads(output_folder.read(POINTER))
    return Version(
        pointer["number"],
        pointer["name"],
        f"{folder}/{pointer['name']}",
        pointer["notes"],
    )


def require_version(folder: str) -> Version:
    """Return the current version, or raise ``FileNotFoundError`` if there is none."""
    version = get_current_version(folder)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return version


@contextmanager
def new_version(folder: str, **notes: Any) -> Iterator[str]:
    """Yield a path to write to, and commit it as the current version if the block exits without error."""
    folder = qualify_path(folder)
    previous = get_current_version(folder)
    number = previous.number + 1 if previous else 1
    name = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
    yield f"{folder}/{name}"
    Folder(folder).write(
        POINTER, json.dumps({"number": number, "name": name, "notes": notes}).encode()
    )


@contextmanager
def new_part(folder: str, **notes: Any) -> Iterator[tuple[str, list[str]]]:
    """Like :func:`new_version`, but append a part to the output instead of rewriting it.

    Yields the new path and the earlier parts whose rows must be copied into it. That list is empty unless the
    latest parts are due for compaction. Tiered compaction keeps both the part count and write amplification
    logarithmic in the number of appends. A base version from :func:`new_version` is never compacted.
    """
    previous = get_current_version(folder)
    parts, tiers, tier = (
        (previous.parts, previous.notes.get("tiers", [None]), 0)
        if previous
        else ([], [], 0)
    )
    while tiers[1 - FAN_IN :] == [tier] * (FAN_IN - 1):
        tiers, tier = tiers[: 1 - FAN_IN], tier + 1
    retained_names = [part.rpartition("/")[2] for part in parts[: len(tiers)]]
    with new_version(
        folder, builds_on=retained_names, tiers=[*tiers, tier], **notes
    ) as path:
        yield path, parts[len(tiers) :]


def list_superseded_versions(folder: str) -> list[str]:
    """List the paths of earlier versions, committed or not, that are not in the current version's ``builds_on``."""
    folder = qualify_path(folder)
    version = require_version(folder)
    names = {info.base_name for info in Folder(folder).entries()}
    matches = (
        re.fullmatch(r"v(\d+)-[0-9a-f]{8}", name)
        for name in names - set(version.notes.get("builds_on", ()))
    )
    return sorted(
        f"{folder}/{match[0]}"
        for match in matches
        if match and int(match[1]) < version.number
    )


def publish_table(df: DataFrame, folder: str, **notes: Any) -> DataFrame:
    """Publish ``df`` as the new version of an output folder, and return a DataFrame that reads it back."""
    with new_version(folder, **notes) as path:
        return write_table(df, path)


def append_table(
    df: DataFrame,
    folder: str,
    compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    **notes: Any,
) -> None:
    """Append rows to the table in an output folder. ``compact`` is applied during compaction and may drop rows."""
    with new_part(folder, **notes) as (path, parts_to_compact):
        if parts_to_compact:
            df = compact(
                df.union(
                    df.sparkSession.read.schema(df.schema).parquet(*parts_to_compact)
                )
            )
        df.write.parquet(path)


def load_table(spark: SparkSession, folder: str, name: str = "") -> DataFrame:
    """Load the table published in a folder. Use ``name`` to select a table from a multi-table output."""
    return spark.read.parquet(
        *[f"{path}/{name}" for path in require_version(folder).parts]
    )
