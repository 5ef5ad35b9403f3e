"""Versioned tables: publish a whole new version, or keep the old one.

A table lives in a folder.  Each publish writes rows to a new, never used
sub-folder and only then appends one row to the folder's manifest.  Readers
resolve the current version from the manifest, so they never see a half
written version, and a run that stops midway leaves the previous version
current.  Nothing is deleted: an abandoned write is an unreferenced folder.

A version is either whole, or holds only the groups that changed since the
version before it: all rows of some companies, say.  Such a version leaves the
files of all other groups in place, and a reader takes every group from the last
version that wrote it.  Or it holds only the rows that a load adds, and all files
before it stay.

The manifest is tiny (one row per publish); reading it is a metadata lookup,
not a scan of the table.
"""

from __future__ import annotations

import datetime as _dt
import functools
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.text import ci

_MANIFEST = "_manifest"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
        # Where the changed groups of a version are listed; NULL for a whole one.
        T.StructField("groups_path", T.StringType()),
        # The load whose rows a version adds; NULL for a version that adds none to another.
        T.StructField("load", T.StringType()),
    ]
)


@dataclass
class PublishResult:
    """Outcome of one publish attempt."""

    published: bool
    version: int | None
    failed_checks: list[str] = field(default_factory=list)


class VersionedTable:
    """A table folder whose current version switches only on a full publish."""

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema

    @property
    def manifest_path(self) -> str:
        return f"{self.base}/{_MANIFEST}"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except Exception as exc:  # the folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _entries(self) -> list[Row]:
        manifest = self._manifest()
        return [] if manifest is None else manifest.orderBy("version").collect()

    def current_parts(self) -> list[Row]:
        """Manifest rows that make up the current version: the last whole one and what changed since."""
        return _parts(self._entries())

    def current_version(self) -> int | None:
        parts = self.current_parts()
        return int(parts[-1]["version"]) if parts else None

    def read(self) -> DataFrame | None:
        """Rows of the current version, or None if nothing was published."""
        parts = self.current_parts()
        return self._read_parts(parts) if parts else None

    def changed_rows(self) -> DataFrame:
        """Rows that the current version took away (``change`` -1) and brought (``change`` 1).

        These are all rows of the groups or the load it replaced, so a row that stayed
        the same is listed with both; only their new rows and the version before are read.
        """
        *earlier, last = self._entries()
        if _is_whole(last):
            raise ValueError("the current version is a whole one")
        before = _parts(earlier)
        if last["load"] is None:
            old = self._read_parts(before)
            listed = self.spark.read.parquet(last["groups_path"])
            (key,) = listed.columns
            groups = listed.select(ci(key).alias("_group")).distinct()
            gone = old.join(groups, ci(old[key]).eqNullSafe(groups["_group"]), "left_semi")
        else:
            replaced = [p["version"] for p in before if p["load"] == last["load"]]
            gone = self._numbered(before).where(F.col("_written").isin(replaced)).drop("_written")
        new = self.spark.read.schema(gone.schema).parquet(last["path"])
        return gone.withColumn("change", F.lit(-1)).unionByName(new.withColumn("change", F.lit(1)))

    def _read_parts(self, parts: Sequence[Row]) -> DataFrame:
        return self._numbered(parts).drop("_written")

    def _numbered(self, parts: Sequence[Row]) -> DataFrame:
        """Current rows of ``parts`` with ``_written``, the version that wrote them."""
        schema = self.schema or self.spark.read.parquet(parts[0]["path"]).schema
        number = lambda p: F.lit(p["version"]).alias("_written")
        written = functools.reduce(
            DataFrame.unionByName, [self.spark.read.schema(schema).parquet(p["path"]).select("*", number(p)) for p in parts]
        )
        groups = [self.spark.read.parquet(p["groups_path"]).select("*", number(p)) for p in parts if p["groups_path"] is not None]
        if not groups:
            return written
        listed = functools.reduce(DataFrame.unionByName, groups)
        (key,) = [c for c in listed.columns if c != "_written"]
        last = listed.groupBy(ci(key).alias("_group")).agg(F.max("_written").alias("_last"))
        current = written.join(last, ci(written[key]).eqNullSafe(last["_group"]), "left")
        # Rows that a load added after their group was replaced are newer than it.
        return current.where(F.col("_last").isNull() | (F.col("_last") <= F.col("_written"))).select(*written.columns)

    def publish(
        self,
        df: DataFrame,
        forbidden: Mapping[str, Column] | None = None,
        rows: int | None = None,
        note: str = "",
        groups: DataFrame | None = None,
    ) -> PublishResult:
        """Write ``df`` as a new version and make it current if it passes its checks.

        ``forbidden`` names conditions that no row may meet, and ``rows``, if given, is
        the number of rows that must arrive.  Both are measured while ``df`` is
        written, so the new version isn't read for them.

        ``groups``, a table of one text column of ``df``, makes ``df`` replace only the
        rows of these groups, compared ignoring case and accents; a group without rows
        in ``df`` disappears.  All other groups keep their files.
        """
        current = self.current_version()
        if groups is not None and current is None:
            raise ValueError("groups can only be replaced in a table that has a version")
        version = 1 if current is None else current + 1
        path = f"{self.base}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        forbidden = dict(forbidden or {})
        measured = Observation()
        counts = [F.count_if(cond).alias(name) for name, cond in forbidden.items()]
        df.observe(measured, F.count(F.lit(1)).alias("_rows"), *counts).write.mode("errorifexists").parquet(f"{path}/rows")
        found = measured.get
        failed = [name for name in forbidden if found[name]]
        if rows is not None and found["_rows"] != rows:
            failed.append("row_count_changed")
        if failed:
            return PublishResult(False, current, failed)
        groups_path = None
        if groups is not None:
            groups_path = f"{path}/groups"
            groups.write.mode("errorifexists").parquet(groups_path)
        self._enter(version, f"{path}/rows", found["_rows"], note, groups_path)
        return PublishResult(True, version)

    def adopt(self, path: str) -> None:
        """Make the Parquet rows at ``path`` the first version, without copying them.

        A table that has a version already stays as it is.  The adopted files belong to
        whoever wrote them, and must not change while the table is in use.
        """
        if self.current_version() is None:
            self._enter(1, path, None, "adopted")

    def append(self, df: DataFrame, load: str) -> PublishResult:
        """Add ``df`` to the current version; only its own rows are written.

        ``load`` names what the rows come from.  Rows that the same load added since the
        last whole version are replaced, all of them, so a load that is stopped and run
        again adds each of its rows once.
        """
        current = self.current_version()
        if current is None:
            raise ValueError("rows can only be added to a table that has a version")
        path, measured = f"{self.base}/v{current + 1:06d}-{uuid.uuid4().hex[:12]}/rows", Observation()
        df.observe(measured, F.count(F.lit(1)).alias("_rows")).write.mode("errorifexists").parquet(path)
        self._enter(current + 1, path, measured.get["_rows"], "added", load=load)
        return PublishResult(True, current + 1)

    def _enter(self, version: int, path: str, rows: int | None, note: str, groups_path: str | None = None, load: str | None = None) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(version, path, rows, now, note, groups_path, load)], MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)


def _is_whole(entry: Row) -> bool:
    return entry["groups_path"] is None and entry["load"] is None


def _parts(entries: Sequence[Row]) -> list[Row]:
    """Those of ``entries``, in order of version, that make up the last one."""
    whole = max((i for i, e in enumerate(entries) if _is_whole(e)), default=len(entries))
    since = entries[whole:]
    newest = {e["load"]: e["version"] for e in since}
    return [e for e in since if e["load"] is None or newest[e["load"]] == e["version"]]


def different_columns(df: DataFrame, wanted: Sequence[T.StructField]) -> list[str]:
    """Names of ``wanted`` columns that ``df`` lacks or has in another type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [f.name for f in wanted if types.get(f.name) != f.dataType]
