"""Stored tables that change together, in one step.

Rows lie in Parquet folders that never change once written.  A version is one small file that names, for every table, the
folders of each of its partitions.  Writing adds folders; only the new version, which appears whole or not at all, makes them part of
the tables.  A reader therefore never sees half a change, and a run that stops leaves the tables as they were.

    tables = VersionedTables(spark, "/data/books")
    change = tables.change()
    change.merge("facts", facts, by=["year", "month"], key=["employee_name"])
    change.replace("rejects", rejects)
    change.commit()
    tables.read("facts").where("year = 2024 and month = 6")      # reads that month's folders
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The folder level that separates what was written at different times; not part of the tables' columns.
WRITTEN = "written"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and a function that makes its Path objects."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), new_path


class VersionedTables:
    """The tables below one folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def version(self) -> int:
        """The number of the newest version; 0 before the first."""
        fs, path = file_system(self.spark, self.root)
        found = fs.globStatus(path(f"{self.root}/versions/*.json"))
        return max((int(status.getPath().getName().removesuffix(".json")) for status in found), default=0)

    def contents(self, version: int) -> dict:
        """What a version says: for each table its schema and the folders of its partitions."""
        if not version:
            return {}
        return json.loads(self.spark.read.text(f"{self.root}/versions/{version:08}.json", wholetext=True).first().value)

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """A table as of a version, the newest by default; None if it has no such table."""
        table = self.contents(self.version() if version is None else version).get(name)
        return table and self.rows(table, table["folders"])

    def rows(self, table: dict, folders: dict[str, list[str]]) -> DataFrame:
        """The rows in the given folders of a table's partitions; where layers overlap, each group's newest."""
        layered = {partition: all_of for partition, all_of in folders.items() if "group" in table and len(all_of) > 1}
        if not layered:
            return self._stored(table, folders).drop(WRITTEN)
        group = [*table["group"], WRITTEN]
        newest = self._stored(table, layered).groupBy(*table["group"]).agg(F.max(WRITTEN).alias(WRITTEN))
        rows = self._stored(table, layered).join(newest, group, "left_semi").drop(WRITTEN)
        single = {partition: all_of for partition, all_of in folders.items() if partition not in layered}
        rows = rows.select(*T.StructType.fromJson(table["schema"]).names)
        return rows.unionByName(self._stored(table, single).drop(WRITTEN)) if single else rows

    def _stored(self, table: dict, folders: dict[str, list[str]]) -> DataFrame:
        schema = T.StructType.fromJson(table["schema"])
        paths = [f"{self.root}/data/{WRITTEN}={folder}/{partition}" for partition, all_of in folders.items() for folder in all_of]
        with_folder = T.StructType([*schema.fields, T.StructField(WRITTEN, T.StringType())])
        if not paths:
            return self.spark.createDataFrame([], with_folder)
        return self.spark.read.schema(with_folder).option("basePath", f"{self.root}/data").parquet(*paths).select(*with_folder.names)

    def change(self) -> Change:
        return Change(self)


class Change:
    """Changes to some of the tables; nobody sees them before ``commit``."""

    def __init__(self, tables: VersionedTables) -> None:
        self.tables = tables
        self.base = tables.version()
        self.contents = tables.contents(self.base)
        self.writes = 0

    def read(self, name: str) -> DataFrame:
        """A table as it will be after ``commit``."""
        return self.tables.rows(self.contents[name], self.contents[name]["folders"])

    def _write(self, rows: DataFrame, by: Sequence[str]) -> dict[str, list[str]]:
        """Write rows into a new folder; returns its partitions.

        A partition with many rows is spread over several tasks and files.  Names of folders ascend in the order of writing.
        """
        self.writes += 1
        folder = f"v{self.base + 1:08}-{self.writes:04}-{uuid.uuid4().hex}"
        path = f"{self.tables.root}/data/{WRITTEN}={folder}"
        if not by:
            rows.write.parquet(path)
            return {"": [folder]}
        rows.hint("rebalance", *by).write.partitionBy(*by).parquet(path)
        fs, new_path = file_system(self.tables.spark, path)
        found = fs.globStatus(new_path("/".join([path, *[f"{column}=*" for column in by]])))
        return {status.getPath().toString().rsplit(f"{folder}/", 1)[1]: [folder] for status in found}

    def _table(self, name: str, rows: DataFrame) -> dict:
        return self.contents.setdefault(name, {"schema": rows.schema.jsonValue(), "folders": {}})

    def replace(self, name: str, rows: DataFrame, by: Sequence[str] = ()) -> None:
        """Replace a whole table."""
        self.contents.pop(name, None)
        self._table(name, rows)["folders"] = self._write(rows, by)

    def replace_partitions(self, name: str, rows: DataFrame, by: Sequence[str], chosen: Sequence[str] = ()) -> None:
        """Replace the partitions that ``rows`` hold, and those in ``chosen`` ('column=value') even by nothing; leave the others."""
        stored = self._table(name, rows)["folders"]
        stored.update(dict.fromkeys(chosen, []) | self._write(rows, by))

    def merge(self, name: str, rows: DataFrame, key: Sequence[str], by: Sequence[str] = ()) -> None:
        """Replace the groups that ``rows`` hold; rows of a group agree in ``key`` and ``by``, which are never null.

        A partition that holds none of the groups yet only gains a folder, and one whose groups are all replaced
        only changes folders.  Where some groups stay, they are written anew.
        """
        table, new = self._table(name, rows), self._write(rows, by)
        stored, group = table["folders"], [*key, *by]
        shared = {partition: folders for partition, folders in stored.items() if partition in new}
        mixed = set()
        if shared:
            given = self.tables.rows(table, {partition: new[partition] for partition in shared}).select(*group, F.lit(True).alias("_given")).distinct()
            old = self.tables.rows(table, shared).select(*group).distinct().join(given, group, "left")
            found = old.groupBy(*by).agg(F.count("_given").alias("_replaced"), F.count(F.lit(1)).alias("_all")).where("_replaced > 0").collect()
            for row in found:
                partition = "/".join(f"{column}={row[column]}" for column in by)
                if row["_replaced"] < row["_all"]:
                    mixed.add(partition)
                else:
                    shared[partition] = []
        if mixed:
            old = self.tables.rows(table, {partition: shared.pop(partition) for partition in mixed})
            given = self.tables.rows(table, {partition: new[partition] for partition in mixed}).select(*group).distinct()
            shared |= self._write(old.join(given, group, "left_anti").select(*rows.columns), by)
        stored.update({partition: shared.get(partition, []) + folders for partition, folders in new.items()})

    def layer(self, name: str, rows: DataFrame, key: Sequence[str], by: Sequence[str] = ()) -> None:
        """As ``merge``, but reads and rewrites nothing that is stored: readers leave out groups that a later layer holds.

        For tables that change often, since the work is that of the new rows alone.
        """
        table = self._table(name, rows)
        table["group"] = [*key, *by]
        for partition, folders in self._write(rows, by).items():
            table["folders"][partition] = table["folders"].get(partition, []) + folders

    def commit(self) -> int:
        """Make the changes visible; an error, and no change, if someone else has committed since this change began."""
        root, number = f"{self.tables.root}/versions", self.base + 1
        fs, path = file_system(self.tables.spark, root)
        draft = path(f"{root}/draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(self.contents).encode()))
        out.close()
        context = self.tables.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        no_options = context._gateway.new_array(hadoop.Options.Rename, 0)
        files = hadoop.FileContext.getFileContext(draft.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toUri(), context._jsc.hadoopConfiguration())
        files.rename(draft, path(f"{root}/{number:08}.json"), no_options)
        return number
