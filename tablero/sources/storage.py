"""A small table store: named tables as versioned Parquet folders.

Layout under a root folder::

    <root>/<table>/v-<stamp>-<id>/part-*.parquet  (+ _SUCCESS)
    <root>/<table>/a-<stamp>-<id>/part-*.parquet  (+ _SUCCESS)
    <root>/<table>/u-<stamp>-<id>/part-*.parquet  (+ _SUCCESS)
    <root>/<table>/_external                      (optional first version)
    <root>/<table>/_keys                          (key columns of updates)

The current version of a table is its newest ``v-`` folder with a ``_SUCCESS``
marker, plus the rows of all later ``a-`` folders, which appends add. Rows of later ``u-``
folders take the place of those with the same key, so a large table with few changes needn't
be written anew; now and then the changes are merged into a new version. Saving as new fails when the table exists; replacing writes a new
version folder and only becomes visible when Spark's commit has written the
marker, so readers keep seeing the old table until the new one is complete,
and a failed write leaves nothing visible. Old versions are never deleted
by the library; retention is the operator's choice.

A table can start from data stored elsewhere (``register``): its first
version is then a pointer to that path, so a job can "replace" a table it
was given without copying or touching the original files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.names import c

#: Updates of a table after which they are merged into a new version.
UPDATES_KEPT = 20


class TableExistsError(FileExistsError):
    """A table with that name already exists."""


class TableStore:
    """Named tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _table_dir(self, name: str) -> str:
        if not name or "/" in name or name.startswith((".", "_")):
            raise ValueError(f"bad table name {name!r}")
        return f"{self.root}/{name}"

    def _complete(self, name: str, kind: str) -> list[str]:
        """The complete folders of one kind (``v-`` or ``a-``), oldest first."""
        d = self._Path(self._table_dir(name))
        if not self._fs.exists(d):
            return []
        out = []
        for st in self._fs.listStatus(d):
            p = st.getPath()
            if st.isDirectory() and p.getName().startswith(kind) and self._fs.exists(
                    self._Path(p, "_SUCCESS")):
                out.append(p.toString())
        return sorted(out)

    def _since(self, name: str, kind: str, version: str | None) -> list[str]:
        """The complete folders of one kind that came after a whole version."""
        stamp = version.rsplit("/v-", 1)[1] if version and "/v-" in version else ""
        return [p for p in self._complete(name, kind) if p.rsplit(f"/{kind}", 1)[1] > stamp]

    def _note(self, name: str, note: str) -> str | None:
        p = self._Path(f"{self._table_dir(name)}/{note}")
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()

    def _write_note(self, name: str, note: str, text: str) -> None:
        out = self._fs.create(self._Path(f"{self._table_dir(name)}/{note}"), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def current_path(self, name: str) -> str | None:
        """Where the newest whole version lies; later appends and updates are not in it."""
        versions = self._complete(name, "v-")
        if versions:
            return versions[-1]
        return self._note(name, "_external")

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no table {name!r} under {self.root}")
        rows = self.spark.read.parquet(path)
        added = self._since(name, "a-", path)
        if added:
            rows = rows.unionByName(self.spark.read.option("mergeSchema", True).parquet(*added), allowMissingColumns=True)
        updates = self._since(name, "u-", path)
        return self._updated(rows, updates, self._note(name, "_keys").split("\t")) if updates else rows

    def _updated(self, rows: DataFrame, updates: list[str], keys: list[str]) -> DataFrame:
        """``rows`` with those of the folders ``updates`` in place of rows with the same keys."""
        stamp = F.regexp_extract("_metadata.file_path", r"/u-(\d+)-[^/]*/[^/]*$", 1)
        changes = self.spark.read.schema(rows.schema).parquet(*updates).select(
            *[c(k).alias(f"__key{i}") for i, k in enumerate(keys)], F.struct(*[c(n) for n in rows.columns]).alias("row"), stamp.alias("stamp"))
        names = [f"__key{i}" for i in range(len(keys))]
        newest = changes.groupBy(*names).agg(F.max_by("row", "stamp").alias("row"))
        same = [c(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
        return rows.join(newest.select(*names), same, "left_anti").unionByName(newest.select("row.*"))

    def register(self, name: str, path: str) -> None:
        """Make data stored at ``path`` the first version of a new table."""
        if self.exists(name):
            raise TableExistsError(name)
        self._write_note(name, "_external", path)

    def _new_dir(self, name: str, kind: str = "v-") -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        return f"{self._table_dir(name)}/{kind}{stamp}-{uuid.uuid4().hex[:8]}"

    def save_new(self, df: DataFrame, name: str) -> str:
        """Save ``df`` as table ``name``; fails if the name exists."""
        if self.exists(name):
            raise TableExistsError(name)
        path = self._new_dir(name)
        df.write.mode("errorifexists").parquet(path)
        return path

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new current version of ``name`` (created if absent)."""
        path = self._new_dir(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, df: DataFrame, name: str) -> str:
        """Add ``df``'s rows to table ``name``; only they are written, in the table's types."""
        if not self.exists(name):
            return self.replace(df, name)
        types = {f.name: f.dataType for f in self.read(name).schema}
        path = self._new_dir(name, "a-")
        df.select(*[c(n).cast(types[n]).alias(n) if n in types else c(n) for n in df.columns]) \
            .write.mode("errorifexists").parquet(path)
        return path

    def append_new(self, df: DataFrame, name: str, keys: list[str]) -> str:
        """Append only rows whose ``keys`` are not in the table yet (idempotent replays)."""
        if self.exists(name):
            fresh = df.join(self.read(name).select(*keys).distinct(), keys, "left_anti")
            return self.append(fresh, name)
        return self.replace(df, name)

    def update(self, df: DataFrame, name: str, keys: list[str]) -> str:
        """Put ``df``'s rows in place of those with the same ``keys``, or add them; only they are written.

        ``df`` has the table's columns and each key once, and a table is always updated by the same
        keys. A NULL in a key counts as a value. Repeating an update changes nothing. Only one job at
        a time may write to the table.
        """
        if not self.exists(name):
            return self.replace(df, name)
        known = self._note(name, "_keys")
        if known is None:
            self._write_note(name, "_keys", "\t".join(keys))
        elif known.split("\t") != keys:
            raise ValueError(f"table {name!r} is updated by {known.split()}, not by {keys}")
        path = self._new_dir(name, "u-")
        df.select(*[c(f.name).cast(f.dataType).alias(f.name) for f in self.read(name).schema]).write.mode("errorifexists").parquet(path)
        if len(self._since(name, "u-", self.current_path(name))) >= UPDATES_KEPT:
            self.compact(name)
        return path

    def compact(self, name: str) -> str:
        """Merge all appends and updates of ``name`` into a new whole version."""
        path = self._new_dir(name)
        self.read(name).write.mode("errorifexists").parquet(path)
        return path

    def names(self) -> list[str]:
        d = self._Path(self.root)
        if not self._fs.exists(d):
            return []
        return sorted(st.getPath().getName() for st in self._fs.listStatus(d)
                      if st.isDirectory() and self.exists(st.getPath().getName()))
