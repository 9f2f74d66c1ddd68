"""Tables that change part by part, and only as a whole load.

Each part of a table (a day, a bucket of keys) lies in the folder of the load that wrote
it last.  A load writes the parts it touches to new folders and then one small list that
names the current folder of every part of every table.  Readers follow the
newest complete list, so a load that fails half way changes nothing, parts that a load
doesn't touch are neither read nor written, and several tables change together.

One load runs at a time.  Folders of earlier loads stay until they are removed from outside.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.sources.files import folder_exists, partition_values

#: Column that names a row's part in what is handed to :meth:`Load.write`.
PART = "part"


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str, pinned: dict[tuple[str, str], str] | None = None):
        self.spark, self.root, self.pinned = spark, root, pinned

    def snapshot(self) -> VersionedTables:
        """The tables as they are now, whatever later loads change."""
        return VersionedTables(self.spark, self.root, self.folders())

    def version(self) -> int:
        """The number of the newest complete load, 0 before the first."""
        done = [n for n in map(int, partition_values(self.spark, f"{self.root}/current", "load"))
                if folder_exists(self.spark, f"{self.root}/current/load={n}/_SUCCESS")]
        return max(done, default=0)

    def folders(self) -> dict[tuple[str, str], str]:
        """The current folder of each (table, part)."""
        if self.pinned is not None:
            return self.pinned
        version = self.version()
        rows = self.spark.read.parquet(f"{self.root}/current/load={version}").collect() if version else []
        return {(r.table, r.part): r.folder for r in rows}

    def read(self, table: str, schema: str | StructType, parts: Collection[str] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its parts only."""
        paths = [f"{self.root}/{folder}" for (name, part), folder in self.folders().items()
                 if name == table and (parts is None or part in parts)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_with_part(self, table: str, schema: str, parts: Collection[str] | None = None) -> DataFrame:
        """As :meth:`read`, with each row's part in column ``part``."""
        schema = f"{schema}, {PART} string"
        paths = [f"{self.root}/{folder}" for (name, part), folder in self.folders().items()
                 if name == table and (parts is None or part in parts)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths).drop("load")


class Load:
    """One load: write tables, then :meth:`commit`."""

    def __init__(self, tables: VersionedTables):
        self.tables, self.number = tables, tables.version() + 1
        self.folders = tables.folders()

    def write(self, table: str, rows: DataFrame, parts: Collection[str],
              spread_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
        """Replace ``parts`` of a table by ``rows``, which have their part in column
        ``part``; returns the rows as written.

        A part is written by one task, or by many if its rows are spread by further
        columns.  Sorted files let readers skip what they don't look for."""
        spark, folder = self.tables.spark, f"{table}/load={self.number}"
        path = f"{self.tables.root}/{folder}"
        dealt = rows.repartition(PART, *spread_by)
        if sort_by:
            dealt = dealt.sortWithinPartitions(PART, *sort_by)
        dealt.write.mode("overwrite").partitionBy(PART).parquet(path)
        written = set(partition_values(spark, path, PART))
        for part in parts:
            self.folders.pop((table, part), None)
        self.folders.update({(table, part): f"{folder}/{PART}={part}" for part in written})
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop(PART).schema)
        return spark.read.schema(fields).parquet(path) if written else rows.drop(PART).limit(0)

    def commit(self) -> None:
        rows = [(table, part, folder) for (table, part), folder in sorted(self.folders.items())]
        (self.tables.spark.createDataFrame(rows, "table string, part string, folder string").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.tables.root}/current/load={self.number}"))
