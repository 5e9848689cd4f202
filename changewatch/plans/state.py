"""Stored state of the monitor in Parquet, written so that retries and restarts are safe.

Parquet files cannot be updated in place, so every job run (a *cycle*)
writes only below its own ``cycle=<id>`` folders, replacing whatever an
earlier attempt of the same cycle left there, and records a commit last.
Readers of state tables see committed cycles only; heartbeats and run
records always count. A cycle ID sorts by the time it observed, so the
latest watermark or key snapshot is the one of the greatest cycle.

Layout below ``root``::

    <table>/cycle=<id>/part-*.parquet      change_log, seen_pks, watermark_state, ...
    run_log/cycle=<id>/phase=<p>/...        an open record first, the closing one last
    _commits/cycle=<id>/...                 (target_table, task_kind, through)
    _merged/<id>/<table>/part-*.parquet     the rows of many cycles, with their cycle
    _merges/<first>~<last>~<id>             an empty file for each valid merged folder

Polls every minute leave many small folders. :meth:`StateStore.merge_cycles` writes the rows of a span of cycles
to one folder and then creates its empty file, in one step: before it, readers use the cycles' own folders, from then on
the merged one.

One writer per state folder is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changewatch import model
from changewatch.functions.time import ts_lit

SCHEMAS = {
    "change_log": model.CHANGE_LOG,
    "seen_pks": model.SEEN_PKS,
    "watermark_state": model.WATERMARK_STATE,
    "pk_snapshot": model.PK_SNAPSHOT,
    "heartbeat_log": model.HEARTBEAT_LOG,
    "run_log": model.RUN_LOG,
}
COMMITS = T.StructType(
    [
        T.StructField("target_table", T.StringType()),
        T.StructField("task_kind", T.StringType()),
        T.StructField("through", T.TimestampNTZType()),
    ]
)
#: Tables whose cycles can be merged.
_MERGED = (*SCHEMAS, "_commits")
#: Ends the folder name of a run record or commit written after its cycle was merged.
_LATE = ".late"
#: Tables read without a commit filter: they record attempts, not state.
ALWAYS_VISIBLE = {"heartbeat_log", "run_log"}


def cycle_id(as_of: dt.datetime, kind: str) -> str:
    """A sortable cycle ID: the observed time to the microsecond, then the job kind."""
    return f"{as_of:%Y%m%dT%H%M%S%f}-{kind}"


class StateStore:
    """The monitor's state tables below one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _files(self, path: str):
        """Spark's file system for ``path``, and the path as it takes it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _merges(self) -> list[tuple[str, str, str]]:
        """``(first cycle, last cycle, folder)`` of each valid merged folder."""
        files, path = self._files(self.path("_merges"))
        return [tuple(found.getPath().getName().split("~")) for found in files.listStatus(path)] if files.exists(path) else []

    def _read(self, name: str, schema: T.StructType, extra: Iterable[str] = ("cycle",)) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField(c, T.StringType()) for c in extra])
        merges = self._merges() if name in _MERGED else []
        try:
            df = self.spark.read.schema(full).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # damaged state is not empty state
                raise
            df = self.spark.createDataFrame([], full)
        for first, last, _ in merges:
            df = df.filter(~F.col("cycle").between(first, last) | F.col("cycle").endswith(_LATE))
        if merges:
            df = df.withColumn("cycle", F.regexp_replace("cycle", f"[.]{_LATE[1:]}$", ""))
            df = df.union(self.spark.read.schema(full).parquet(*(f"{self.path('_merged')}/{folder}/{name}" for _, _, folder in merges)))
        return df

    def _cycle_path(self, name: str, cycle: str) -> str:
        """Where ``cycle`` has its rows of ``name``; a merged cycle only takes run records and commits."""
        if name in _MERGED and any(first <= cycle <= last for first, last, _ in self._merges()):
            if name not in ("run_log", "_commits"):
                raise ValueError(f"cycle {cycle} has been merged and cannot be written again")
            cycle += _LATE
        return f"{self.path(name)}/cycle={cycle}"

    def merge_cycles(self, start: dt.datetime, end: dt.datetime) -> int:
        """Merge all cycles that observed at ``start`` or later, before ``end``; returns how many.

        Readers see the same rows as before, each once, at any time during the merge and if it stops anywhere. Cycles
        without a commit stay hidden, and show once they are committed. Merged cycles are left alone, so merging
        again does nothing. The cycles' own folders are no longer read; :meth:`drop_merged_cycles` removes them.
        """
        merges, cycles = self._merges(), set()
        for name in _MERGED:
            files, path = self._files(self.path(name))
            if files.exists(path):
                cycles.update(found.getPath().getName().removeprefix("cycle=") for found in files.listStatus(path))
        low, high = cycle_id(start, ""), cycle_id(end, "")
        left = sorted(c for c in cycles if low <= c < high and not any(first <= c <= last + _LATE for first, last, _ in merges))
        for _, group in groupby(left, lambda cycle: sum(first < cycle for first, _, _ in merges)):  # between earlier merges
            span = list(group)
            folder = uuid.uuid4().hex
            for name in _MERGED:
                raw = self.commits() if name == "_commits" else self.read_raw(name)
                rows = raw.filter(F.col("cycle").between(span[0], span[-1]))
                rows.hint("rebalance").write.parquet(f"{self.path('_merged')}/{folder}/{name}")
            files, path = self._files(f"{self.path('_merges')}/{span[0]}~{span[-1]}~{folder}")
            files.createNewFile(path)
        return len(left)

    def drop_merged_cycles(self) -> int:
        """Remove the folders of merged cycles that this store object wrote itself; returns how many.

        Call it when no reader that began before the merge is left. Folders of earlier runs stay; the
        storage's own clean-up may remove them, as nothing reads them.
        """
        merges = self._merges()
        merged = lambda cycle: not cycle.endswith(_LATE) and any(first <= cycle <= last for first, last, _ in merges)
        gone = [path for path in self._made if merged(path.rsplit("cycle=", 1)[-1])]
        for path in gone:
            self.drop(path)
        return len(gone)

    def read_extra(self, name: str, schema: T.StructType, before: str | None = None) -> DataFrame:
        """Committed rows of a table outside the standard set, with its ``cycle``."""
        df = self._read(name, schema)
        if before is not None:
            df = df.filter(F.col("cycle") < F.lit(before))
        done = self.commits(before).select("cycle").distinct()
        return df.join(done, "cycle", "left_semi")

    def write_extra(self, name: str, df: DataFrame, cycle: str) -> None:
        """Replace this cycle's rows of a table outside the standard set."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/cycle={cycle}")

    def commits(self, before: str | None = None) -> DataFrame:
        """``(cycle, target_table, task_kind, through)`` of committed work, cycles before ``before``."""
        df = self._read("_commits", COMMITS)
        return df if before is None else df.filter(F.col("cycle") < F.lit(before))

    def read_raw(self, name: str) -> DataFrame:
        """Every row of ``name`` with its ``cycle``, committed or not."""
        extra = ("cycle", "phase") if name == "run_log" else ("cycle",)
        return self._read(name, SCHEMAS[name], extra)

    def read(self, name: str, before: str | None = None) -> DataFrame:
        """The visible rows of ``name``, without the bookkeeping columns (see :meth:`visible`)."""
        return self.visible(name, before).select(*[f.name for f in SCHEMAS[name].fields])

    def visible(self, name: str, before: str | None = None) -> DataFrame:
        """The visible rows of ``name`` with the ``cycle`` that wrote each.

        With ``before``, only cycles sorting before it: the state a rerun of
        that cycle starts from, so rerunning any cycle gives the same result.
        """
        df = self.read_raw(name)
        if before is not None:
            df = df.filter(F.col("cycle") < F.lit(before))
        if name not in ALWAYS_VISIBLE:
            done = self.commits(before).select("cycle", "target_table").distinct()
            df = df.join(done, ["cycle", "target_table"], "left_semi")
        return df

    def latest(self, name: str, keys: list[str], before: str | None = None) -> DataFrame:
        """Committed rows of ``name`` from the greatest cycle per ``keys``."""
        df = self.read_raw(name)
        if before is not None:
            df = df.filter(F.col("cycle") < F.lit(before))
        done = self.commits(before).select("cycle", "target_table").distinct()
        df = df.join(done, ["cycle", "target_table"], "left_semi")
        w = Window.partitionBy(*keys)
        df = df.withColumn("_last", F.max("cycle").over(w)).filter(F.col("cycle") == F.col("_last"))
        return df.select(*[f.name for f in SCHEMAS[name].fields])

    def watermarks(self, before: str | None = None) -> DataFrame:
        """Current ``watermark_state``: per table and column, the latest committed value."""
        marks = self.latest("watermark_state", ["target_table", "watermark_column"], before)
        newest = F.max_by(F.struct("last_seen_at", "updated_at"), "updated_at").alias("mark")
        return marks.groupBy("target_table", "watermark_column").agg(newest).select("target_table", "watermark_column", "mark.*")

    def snapshot(self, before: str | None = None) -> DataFrame:
        """Current key snapshot: per table, the keys of its latest committed sweep or seed."""
        df = self.read_raw("pk_snapshot")
        if before is not None:
            df = df.filter(F.col("cycle") < F.lit(before))
        done = self.commits(before).select("cycle", "target_table").distinct()
        df = df.join(done, ["cycle", "target_table"], "left_semi")
        last = df.groupBy("target_table").agg(F.max("cycle").alias("cycle"))
        return df.join(F.broadcast(last), ["target_table", "cycle"], "left_semi").select(
            *[f.name for f in model.PK_SNAPSHOT.fields]
        )

    def progress(self, task_kind: str) -> DataFrame:
        """``(target_table, through)``: the last observation a committed task covered."""
        return (
            self.commits()
            .filter(F.col("task_kind") == task_kind)
            .groupBy("target_table")
            .agg(F.max("through").alias("through"))
        )

    def write(self, name: str, df: DataFrame, cycle: str) -> None:
        """Replace this cycle's rows of ``name`` (never another cycle's)."""
        cols = [f.name for f in SCHEMAS[name].fields]
        self._write(df.select(*cols), self._cycle_path(name, cycle))

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)
        self._made.add(path)

    def new_folder(self, name: str) -> str:
        """A path below ``name`` that nothing else uses; :meth:`drop` removes it."""
        folder = f"{self.path(name)}/{uuid.uuid4().hex}"
        self._made.add(folder)
        return folder

    def drop(self, folder: str) -> None:
        """Remove a folder that this store object made."""
        self._made.remove(folder)
        files, path = self._files(folder)
        files.delete(path, True)

    def write_runs(self, df: DataFrame, cycle: str, phase: str) -> None:
        """Write run records of ``cycle``: phase ``0-open`` first, ``1-close`` last."""
        cols = [f.name for f in model.RUN_LOG.fields]
        df.select(*cols).write.mode("overwrite").parquet(f"{self._cycle_path('run_log', cycle)}/phase={phase}")
        self._made.add(self._cycle_path("run_log", cycle))

    def commit(self, cycle: str, tables: Iterable[str], task_kind: str, through: dt.datetime | None) -> None:
        """Mark ``tables`` of ``cycle`` done; until then readers do not see their state."""
        rows = [(t, task_kind) for t in sorted(set(tables))]
        stamp = ts_lit(through) if through is not None else F.lit(None).cast("timestamp_ntz")
        df = self.spark.createDataFrame(rows, "target_table string, task_kind string").select(
            "target_table", "task_kind", stamp.alias("through")
        )
        self._write(df.coalesce(1), self._cycle_path("_commits", cycle))

    def run_ledger(self) -> DataFrame:
        """Every run record written, open and closing images alike."""
        return self.read("run_log")
