"""The history of every row of a source, built from its full copies.

A version is a distinct combination of a row's columns. It is valid from the first copy that shows it until the
next copy that does not, and again if it returns. The history is a stored table: closed versions are only ever
added, and the open ones are replaced as new copies come in (see :mod:`changewatch.plans.folders`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changewatch.functions.time import ts_lit
from changewatch.plans.detection import flagged
from changewatch.plans.folders import RunFolders
from changewatch.session import scratch_dir
from changewatch.sources.catalog import FLAGGED_CONTENT, FLAGGED_SOURCE


class RowHistory(RunFolders):
    """The stored history of a source whose rows have the fields ``version``, among them ``key``."""

    def __init__(self, spark: SparkSession, root: str, version: list[T.StructField], key: str):
        super().__init__(spark, root)
        self.version = version
        self.columns = [field.name for field in version]
        self.key = key

    def _stored(self, is_open: bool) -> DataFrame:
        """Versions still open after the last finished run, or those closed by any."""
        times = [T.StructField(name, T.TimestampNTZType()) for name in ("valid_from", "valid_to")]
        schema = T.StructType([*self.version, *times, T.StructField("run", T.StringType()), T.StructField("open", T.BooleanType())])
        runs = self.finished()
        if not runs:
            return self.spark.createDataFrame([], schema).drop("run", "open")
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/versions")
        return rows.filter((F.col("open") == is_open) & F.col("run").isin(runs[-1:] if is_open else runs)).drop("run", "open")

    def take_in(self, copies: DataFrame, copy_col: str) -> int:
        """Add the copies later than those already taken in; returns how many there were.

        Rows repeated within a copy count once, and rows without a key are left out. NULL equals NULL, and text
        compares exactly. Only a version's own appearances are compared, in one shuffle for any number of copies.
        """
        last = self.last_run()
        new = copies if last is None else copies.filter(F.col(copy_col) > ts_lit(last))
        times = [row[0] for row in new.select(copy_col).distinct().sort(copy_col).collect()]
        if not times:
            return 0
        # place 0 is the last copy of the run before; a version that ends at a place was gone at the time after it
        places = self.spark.createDataFrame(
            list(zip(range(len(times) + 1), [last, *times], [*times, None])), "place int, copied timestamp_ntz, valid_to timestamp_ntz"
        )
        shown = new.filter(F.col(self.key).isNotNull()).select(*self.columns, F.col(copy_col).alias("copied")).distinct()
        shown = shown.join(F.broadcast(places.select("copied", "place")), "copied").select(*self.columns, F.col("copied").alias("valid_from"), "place")
        shown = shown.union(self._stored(True).select(*self.columns, "valid_from", F.lit(0)))
        unbroken = F.col("place") - F.row_number().over(Window.partitionBy(*self.columns).orderBy("place"))
        spans = shown.withColumn("span", unbroken).groupBy(*self.columns, "span").agg(F.min("valid_from").alias("valid_from"), F.max("place").alias("place"))
        rows = spans.join(F.broadcast(places.select("place", "valid_to")), "place").select(*self.columns, "valid_from", "valid_to", F.col("valid_to").isNull().alias("open"))
        replaced, run = self.finished()[-1:], self._new_run(times[-1])
        rows.write.partitionBy("open").parquet(self._folder("versions", run))
        self._finish(run)
        for old in replaced:
            self._drop(f"{self.root}/versions/run={old}/open=true")
        return len(times)

    def read(self) -> DataFrame:
        """Every version with ``valid_from`` and ``valid_to``, which is NULL where the latest copy still has it."""
        return self._stored(False).union(self._stored(True))

    def at(self, time: dt.datetime) -> DataFrame:
        """The distinct rows that the source held at ``time``."""
        valid = (F.col("valid_from") <= ts_lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts_lit(time)))
        return self.read().filter(valid).select(*self.columns)


def row_history_job(spark, data_dir, state_dir=None) -> DataFrame:
    """The history of every row of the flagged source over all its copies."""
    copies, _ = flagged(spark, data_dir)
    fields = [copies.schema[name] for name in (FLAGGED_SOURCE.key, *FLAGGED_CONTENT)]
    history = RowHistory(spark, state_dir or scratch_dir(spark, "history"), fields, FLAGGED_SOURCE.key)
    history.take_in(copies, FLAGGED_SOURCE.copy_col)
    return history.read()


_VERSION = ", ".join((FLAGGED_SOURCE.key, *FLAGGED_CONTENT))
#: What `row_history_job` returns, in DuckDB's SQL.
ROW_HISTORY_SQL = f"""
WITH copies AS (SELECT snapshot_at, row_number() OVER w AS place, lead(snapshot_at) OVER w AS following
    FROM (SELECT DISTINCT snapshot_at FROM skill_snapshots) WINDOW w AS (ORDER BY snapshot_at)),
shown AS (SELECT DISTINCT {_VERSION}, snapshot_at, place, following FROM skill_snapshots JOIN copies USING (snapshot_at) WHERE candskillid IS NOT NULL),
spans AS (SELECT *, place - row_number() OVER (PARTITION BY {_VERSION} ORDER BY place) AS span FROM shown)
SELECT {_VERSION}, min(snapshot_at) AS valid_from, CASE WHEN bool_or(following IS NULL) THEN NULL ELSE max(following) END AS valid_to
FROM spans GROUP BY {_VERSION}, span"""
