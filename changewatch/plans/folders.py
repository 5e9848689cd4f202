"""Stored tables to which runs add rows that count only once the run has finished.

Files lie below the run that wrote them, and an empty file marks a finished run::

    <table>/run=<time>-<attempt>/...
    _finished/<time>-<attempt>

Creating the empty file is the one step that makes a run's rows valid. A run that stops before it leaves files that
nothing reads. One writer per folder is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from changewatch.session import use_utc

_TIME = "%Y%m%dT%H%M%S%f"


class RunFolders:
    """Tables below one shared folder, written run by run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    def _files(self, path: str):
        """Spark's file system for ``path``, and the path as it takes it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def finished(self) -> list[str]:
        """Finished runs, the latest last."""
        files, path = self._files(f"{self.root}/_finished")
        return sorted(found.getPath().getName() for found in files.listStatus(path)) if files.exists(path) else []

    def last_run(self) -> dt.datetime | None:
        """The time up to which the last finished run went."""
        runs = self.finished()
        return dt.datetime.strptime(runs[-1].split("-")[0], _TIME) if runs else None

    def _new_run(self, at: dt.datetime) -> str:
        return f"{at:{_TIME}}-{uuid.uuid4().hex}"

    def _folder(self, table: str, run: str) -> str:
        """Where this object writes rows of ``table`` in ``run``."""
        folder = f"{self.root}/{table}/run={run}"
        self._made.add(folder)
        return folder

    def _finish(self, run: str) -> None:
        files, path = self._files(f"{self.root}/_finished/{run}")
        files.createNewFile(path)

    def _drop(self, part: str) -> None:
        """Remove a part of a run's folder, if this object wrote it."""
        if part.rsplit("/", 1)[0] in self._made:
            files, path = self._files(part)
            files.delete(path, True)
