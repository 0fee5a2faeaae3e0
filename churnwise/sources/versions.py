"""Outputs that are replaced as a whole and stay readable whenever a job stops.

Each write goes to a new folder under the output's root. Only when it is
complete does an empty file, ``_in_use/<number>-<folder>``, put it into use:
creating a file is one step on any storage, so readers find all of one version
or all of another. The names tell which versions were in use before, so an
earlier one can be put back without writing it again. Folders of old versions
stay until whoever owns the root removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

LOG = "_in_use"


def _log(spark: SparkSession, root: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{LOG}")
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def used_versions(spark: SparkSession, root: str) -> list[str]:
    """Folder names in the order in which they were put into use; the last one is in use."""
    folder, storage = _log(spark, root)
    if not storage.exists(folder):
        return []
    names = sorted(status.getPath().getName() for status in storage.listStatus(folder))
    return [name.split("-", 1)[1] for name in names]


def in_use(spark: SparkSession, root: str) -> str:
    """The folder to read; ``root`` itself where no version was ever put into use."""
    used = used_versions(spark, root)
    return f"{root}/{used[-1]}" if used else root


def new_version(root: str) -> str:
    """A folder for the next version; readers don't see it yet."""
    return f"{root}/version-{uuid.uuid4().hex[:12]}"


def use(spark: SparkSession, root: str, version: str) -> str:
    """Put a complete version of ``root`` into use."""
    folder, storage = _log(spark, root)
    name = version.rsplit("/", 1)[-1]
    entry = spark._jvm.org.apache.hadoop.fs.Path(folder, f"{len(used_versions(spark, root)):012d}-{name}")
    storage.create(entry, False).close()  # fails if another job took this number
    return f"{root}/{name}"


def replace(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill a new folder, then put it into use."""
    version = new_version(root)
    write(version)
    return use(spark, root, version)


def restore(spark: SparkSession, root: str) -> str:
    """Put the version before the current one back into use.

    Versions that were put back themselves don't count as runs: restoring twice
    goes back two runs.
    """
    runs: list[str] = []
    for name in used_versions(spark, root):
        # A name that stood before returns to its place; what came after it is undone.
        runs = runs[: runs.index(name) + 1] if name in runs else [*runs, name]
    if len(runs) < 2:
        raise ValueError(f"{root} has no earlier version to restore")
    return use(spark, root, runs[-2])
