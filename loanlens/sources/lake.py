"""Layered table storage: staging views, intermediate and analytics tables, by folder and by name.

Tables live under one root folder, one sub-folder per layer (``raw``,
``intermediate``, ``analytics``, ``quality`` ...).  The root is the session
setting ``spark.loanlens.lake.dir`` when present, else the session's
``spark.sql.warehouse.dir``, so on a cluster it is the shared warehouse.

Every write of a table goes to a new build folder inside the table's folder,
and readers take the latest finished build.  So readers see the old table or
the new one, two builds at once do not disturb each other, rows returned
earlier stay readable, and a job stopped midway leaves the table as it was.
Old builds are kept; whoever runs the lake removes them when nobody reads them.

Tables can also be published in Spark's catalog as ``layer.name``, where every
session of the catalog finds them.  Publishing points the name at a finished
build in one step.  With a Hive metastore the names outlive the application.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAKE_DIR_SETTING = "spark.loanlens.lake.dir"
_BUILD = "build-"
#: Partitions that one statement adds to a table.
_PARTITIONS_AT_ONCE = 1000
#: Compression of stored rows; layers are written and read as a whole, so size counts more than speed.
_STORED = {"compression": "zstd"}


def version_label(source: str) -> str:
    """A short name for what a table was built from."""
    return hashlib.sha1(source.encode()).hexdigest()[:16]


def _arranged(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
    """Rows dealt out by partition, large ones over several tasks, and sorted within each task."""
    ordered = [*partition_by, *sort_by]
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    elif sort_by:
        df = df.repartitionByRange(*sort_by)
    return df.sortWithinPartitions(*ordered) if ordered else df


class Lake:
    """Layered Parquet tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            root = spark.conf.get(LAKE_DIR_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        """Hadoop's file system and path object for a path."""
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), target

    def builds(self, layer: str, name: str, source: str | None = None) -> list[str]:
        """Folders of a table's finished builds, oldest first; of one source only, if given."""
        ending = "" if source is None else f"-{version_label(source)}"
        fs, pattern = self._fs(f"{self.path(layer, name)}/{_BUILD}*{ending}/_SUCCESS")
        return sorted(status.getPath().getParent().toString() for status in fs.globStatus(pattern) or [])

    def current(self, layer: str, name: str) -> str:
        """The folder of a table's latest finished build, or the table's own folder if it has no builds."""
        done = self.builds(layer, name)
        return done[-1] if done else self.path(layer, name)

    def new_build(self, layer: str, name: str) -> str:
        """A folder for a new build of a table or model, later in order than all before it."""
        return f"{self.path(layer, name)}/{_BUILD}{time.time_ns():020d}-{uuid.uuid4().hex}"

    def build(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        source: str | None = None,
        find_by: Sequence[str] = (),
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ) -> str:
        """Store ``df`` as a new build of a table and return its folder.

        With ``partition_by`` each task writes few folders, a large partition
        is split over several tasks, and rows are sorted within each file so
        Parquet min/max statistics can skip row groups.  ``source`` names what
        the rows were built from, so that :meth:`builds` can find them by it.
        Columns in ``find_by`` get Bloom filters, so that looking up one value
        skips the row groups that don't hold it, however they are sorted.
        ``derive`` adds columns that follow from the others of a row.  It runs
        after the rows are dealt out, so that these columns are not moved.
        """
        ending = "" if source is None else f"-{version_label(source)}"
        target = self.new_build(layer, name) + ending
        rows = _arranged(df, partition_by, sort_by)
        writer = (derive(rows) if derive else rows).write.options(**_STORED)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for column in find_by:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        if find_by:  # no larger than the values need
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
        writer.parquet(target)
        return target

    def read_build(self, folder: str, schema: StructType) -> DataFrame:
        """The rows of one build, with the columns in their order."""
        return self.spark.read.schema(schema).parquet(folder).select(*schema.names)

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        source: str | None = None,
    ) -> DataFrame:
        """Replace a table with ``df`` (see :meth:`build`) and return the stored rows."""
        return self.read_build(self.build(df, layer, name, partition_by, sort_by, source), df.schema)

    def catalog_name(self, layer: str, name: str) -> str:
        """``layer.name``, with the layer's namespace created if the catalog lacks it."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")
        return f"`{layer}`.`{name}`"

    def publish_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Give a query a name that every session of the catalog can read; nothing is stored."""
        view = self.catalog_name(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return self.spark.table(view)

    def point_table(
        self, layer: str, name: str, folder: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> str:
        """Let the catalog's table ``layer.name`` read a folder of Parquet files from now on; returns the name.

        A table that exists with the same columns only gets its location changed, so readers find the old rows or the
        new ones.  Partitions are found by their folders.
        """
        table = self.catalog_name(layer, name)
        if self.spark.catalog.tableExists(table):
            columns = [(f.name, f.dataType) for f in self.spark.table(table).schema]
            if dict(columns) == {f.name: f.dataType for f in schema}:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
                return table
            self.spark.sql(f"DROP TABLE {table}")
        self._create_table(table, folder, schema, partition_by, listed=False)
        return table

    def _create_table(
        self, table: str, folder: str, schema: StructType, partition_by: Sequence[str], listed: bool
    ) -> None:
        """A catalog table over a folder, with partitions listed in the catalog or found by their folders."""
        setting = "spark.sql.hive.manageFilesourcePartitions"
        before = self.spark.conf.get(setting)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.conf.set(setting, str(listed).lower())
        try:
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parts} LOCATION '{folder}'")
        finally:
            self.spark.conf.set(setting, before)

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        source: str | None = None,
        find_by: Sequence[str] = (),
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Store ``df`` as a new :meth:`build`, point the catalog's ``layer.name`` at it and return the stored rows."""
        folder = self.build(df, layer, name, partition_by, sort_by, source, find_by, derive)
        schema = (derive(df) if derive else df).schema
        self.point_table(layer, name, folder, schema, partition_by)
        return self.read_build(folder, schema)

    def replace_parts(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        keep: bool = True,
        arranged: bool = False,
    ) -> DataFrame:
        """Put the partitions present in ``df`` in place of those of a named table; all others stay as they are,
        or go if ``keep`` is false.  Rows that already lie together by partition are not moved if ``arranged`` is true.

        The new partitions are written once, to a folder of their own.  A new table in the catalog then lists them
        together with the folders of the partitions that stay, and the view ``layer.name`` is moved to that table.  Until
        then readers see the old rows, also when the job stops midway; running it again is harmless.
        """
        view, version = self.catalog_name(layer, name), f"{time.time_ns():020d}_{uuid.uuid4().hex}"
        folder = f"{self.path(layer, name)}/parts-{version}"
        rows = df if arranged else _arranged(df, partition_by, sort_by)
        rows.write.options(**_STORED).partitionBy(*partition_by).parquet(folder)
        parts = {}
        if keep and self.spark.catalog.tableExists(view):
            parts = _part_folders(self.spark.table(view).inputFiles(), len(partition_by))
        written = self.spark.read.schema(df.schema).parquet(folder)
        parts |= _part_folders(written.inputFiles(), len(partition_by))

        table = self.catalog_name(layer, f"{name}_{version}")
        self._create_table(table, folder, df.schema, partition_by, listed=True)
        specs = [f"PARTITION ({_part_values(part)}) LOCATION '{place}'" for part, place in sorted(parts.items())]
        for k in range(0, len(specs), _PARTITIONS_AT_ONCE):
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(specs[k : k + _PARTITIONS_AT_ONCE])}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")
        return self.spark.table(view)

    def read(
        self,
        layer: str,
        name: str,
        schema: StructType | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.current(layer, name))
        if columns is not None:
            df = df.select(*columns)
        return df

    def exists(self, layer: str, name: str) -> bool:
        fs, path = self._fs(self.path(layer, name))
        return bool(fs.exists(path))

    def checkpoint_dir(self) -> str:
        """The session's checkpoint folder, set under the lake only when unset."""
        return ensure_checkpoint_dir(self.spark, f"{self.root}/_checkpoints")

    def write_scratch(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` in the shared checkpoint folder and read it back.

        Used where a job must cut lineage, for example before overwriting
        partitions that the rows were computed from.  Every call has a folder
        of its own, so jobs running at once do not meet.
        """
        lake_id = hashlib.sha1(self.root.encode()).hexdigest()[:12]
        path = f"{self.checkpoint_dir().rstrip('/')}/loanlens/{lake_id}/{name}-{uuid.uuid4().hex}"
        df.write.options(**_STORED).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def _part_folders(files: Sequence[str], levels: int) -> dict[tuple[str, ...], str]:
    """Folder of each partition, by its ``column=value`` levels, from the files of a table."""
    folders = {file.rsplit("/", 1)[0] for file in files}
    return {tuple(folder.split("/")[-levels:]): folder for folder in folders}


def _part_values(part: Sequence[str]) -> str:
    """A partition's levels as SQL writes them."""
    pairs = (level.split("=", 1) for level in part)
    return ", ".join(f"{c}={'null' if v == '__HIVE_DEFAULT_PARTITION__' else repr(v)}" for c, v in pairs)


def stored_statistics(stats: DataFrame, name: str) -> DataFrame:
    """Store a table of statistics per group, so that Spark knows its size before it joins it to all rows."""
    return Lake(stats.sparkSession).write_scratch(stats, name)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return ``spark.checkpoint.dir``; set it to ``fallback`` only when unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current or fallback)
    return current or sc.getCheckpointDir()
