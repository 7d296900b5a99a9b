"""Atomic writes on any Hadoop file system, including object stores.

Each write goes to a new numbered directory and commits by creating a marker file in it. Readers
only see committed directories, so an interrupted write is invisible, and a commit requires no
renames or deletes.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from defect_curves.sources.workspace import get_file_system

_COMMIT_MARKER = "_COMPLETE"


class Version(NamedTuple):
    """A committed write: a complete snapshot if `full`, otherwise a delta on earlier versions."""

    number: int
    full: bool
    folder: str


def iter_versions_newest_first(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield the committed versions under `path`, newest first."""
    fs, root = get_file_system(spark, path)
    if not fs.exists(root):
        return
    names = [entry.getPath().getName() for entry in fs.listStatus(root)]
    for name in sorted(names, reverse=True):
        if fs.exists(root.suffix(f"/{name}/{_COMMIT_MARKER}")):
            number, kind, _ = name.split("-")
            yield Version(int(number), kind == "full", posixpath.join(path, name))


@contextmanager
def new_version(
    spark: SparkSession, path: str, number: int, full: bool = True
) -> Iterator[str]:
    """Yield a directory to write to, and commit it if the block exits without an error."""
    kind = "full" if full else "changes"
    version_dir = posixpath.join(path, f"{number:019d}-{kind}-{uuid.uuid4().hex}")
    yield version_dir
    fs, marker_path = get_file_system(
        spark, posixpath.join(version_dir, _COMMIT_MARKER)
    )
    fs.create(marker_path, False).close()
