"""Layered tables in the session catalog, stored as Parquet.

A :class:`Warehouse` owns one database per layer (``stage``, ``core``,
``anlz``, ``quarantine``), optionally prefixed so that several warehouses can
live in one catalog. An append to a partitioned table is written to a fresh
folder, and each of its partitions then moves into the table by one rename, so
readers see all of a load or none of it. Replacements write a complete new copy
in a fresh folder and then point the table at it, so a failed replacement also
leaves the old content readable.

A table may be bucketed by a column: rows are then kept in a fixed number of
files by that column's hash, and a join on it reads the table in place. The
number of buckets is part of the folder's name, so a later process finds it.

Which folder a table reads from is also recorded beside its data, as the newest
empty file in ``<root>/<layer>/<table>/_current``. A new process, whose catalog
starts empty, finds every table again by it. Only one process at a time may
replace a table: jobs hold a lease (:meth:`Warehouse.exclusive`) while they run.

A replaced copy stays for ``keep_hours``, for those who still read it. The
warehouse that made it then removes it with its next replacement; copies that
outlive their process are left to the storage's own expiry rules.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps
from threading import get_ident
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("stage", "core", "anlz", "quarantine")

# A lease older than this is taken for that of a run that died.
LEASE_HOURS = 6
# How long a replaced copy of a table stays readable.
KEEP_HOURS = 24
# Files below this size count as small when a table is compacted.
SMALL_FILE_BYTES = 1024 * 1024
# Up to so many partitions a shuffle writes rows straight to disk; beyond, a task gathers all of its rows in memory first.
MOST_UNSORTED_PARTITIONS = 200
# A task reads whole row groups, so a table has small ones that many tasks can share.
ROW_GROUP_BYTES = 16 * 1024 * 1024


class RunInProgressError(RuntimeError):
    """Another run of the same job works on the warehouse."""


def one_run_at_a_time(job: str) -> Callable:
    """Let a function whose first argument is a :class:`Warehouse` hold the lease of ``job`` while it runs."""

    def decorate(run: Callable) -> Callable:
        @wraps(run)
        def alone(wh: Warehouse, *args, **kwargs):
            with wh.exclusive(job):
                return run(wh, *args, **kwargs)

        return alone

    return decorate


def _partition_spec(folder: str) -> str:
    """A partition's folder name, such as ``load_id=a%3Ab``, as SQL: ``load_id = 'a:b'``."""
    pairs = (part.partition("=") for part in folder.split("/"))
    texts = ((column, unquote(value).replace("\\", "\\\\").replace("'", "\\'")) for column, _, value in pairs)
    return ", ".join(f"{column} = '{value}'" for column, value in texts)


class Warehouse:
    """Catalog databases ``<prefix><layer>`` whose tables live under ``root``.

    A layer's database is created when the first table of that layer is declared.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", keep_hours: float = KEEP_HOURS) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.keep_hours = keep_hours
        self._databases: set[str] = set()
        self._leases: set[tuple[str, int]] = set()
        self._made: set[str] = set()
        self._replaced: dict[str, tuple[str, float]] = {}
        self._layouts: dict[str, tuple[list[str], str | None, int]] = {}

    def _ensure_database(self, layer: str) -> None:
        if layer not in self._databases:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'")
            self._databases.add(layer)

    @classmethod
    def fresh(cls, spark: SparkSession, root: str) -> Warehouse:
        """A warehouse with a unique prefix, for one isolated run."""
        return cls(spark, root, prefix=f"w{uuid.uuid4().hex[:10]}_")

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, table: str) -> str:
        """Catalog name of ``layer.table``."""
        layer, _, short = table.partition(".")
        return f"{self.database(layer)}.{short}"

    def location(self, table: str) -> str:
        layer, _, short = table.partition(".")
        return f"{self.root}/{layer}/{short}"

    def create_if_absent(
        self,
        table: str,
        schema: StructType,
        partition_by: list[str] | None = None,
        defaults: dict[str, str] | None = None,
        initial: DataFrame | None = None,
        bucket_by: tuple[str, int] | None = None,
    ) -> None:
        """Declare ``table`` with ``schema``, keeping the data it has, also from an earlier process.

        A table that has never been stored starts with the rows of ``initial``,
        in as many buckets of a column as ``bucket_by`` names; one that has been
        keeps its number of buckets.

        ``defaults`` maps a column to a SQL expression that fills it when an
        ``INSERT`` with a column list leaves it out, such as
        ``{"insert_date": "current_date()"}``.
        """
        self._ensure_database(table.partition(".")[0])
        if self.spark.catalog.tableExists(self.name(table)):
            return
        partition_by = partition_by or []
        recorded = self._recorded_folder(table)
        folder = recorded or self._new_folder(table, bucket_by[1] if bucket_by else 0)
        buckets = self._buckets(folder)
        self._create(self.name(table), schema, partition_by, (bucket_by[0], buckets) if bucket_by and buckets else None, folder, defaults)
        if recorded:
            if partition_by:
                self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
            return
        path, fs = self._path(folder)
        fs.mkdirs(path)
        self._made.add(folder)
        if initial is not None:
            try:
                self._arranged(table, initial).write.insertInto(self.name(table))
            except BaseException:
                self.spark.sql(f"DROP TABLE {self.name(table)}")
                raise
        self._record_folder(table, folder)

    def _create(
        self,
        name: str,
        schema: StructType,
        partition_by: list[str],
        bucket_by: tuple[str, int] | None,
        folder: str,
        defaults: dict[str, str] | None = None,
    ) -> None:
        """Create the catalog table ``name`` over the files in ``folder``, which it doesn't own."""
        defaults = defaults or {}
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "")
            for f in schema.fields
        )
        partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        bucketed = f" CLUSTERED BY ({bucket_by[0]}) INTO {bucket_by[1]} BUCKETS" if bucket_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{partitioned}{bucketed} LOCATION '{folder}'")

    def _new_folder(self, table: str, buckets: int = 0) -> str:
        return f"{self.location(table)}/{uuid.uuid4().hex[:8]}" + (f"-{buckets}-buckets" if buckets else "")

    @staticmethod
    def _buckets(folder: str) -> int:
        """The number of buckets in a folder's name; 0 if it has none."""
        found = re.search("-([0-9]+)-buckets$", folder)
        return int(found[1]) if found else 0

    def _layout(self, table: str) -> tuple[list[str], str | None, int]:
        """The table's partition columns, bucketed column and number of buckets.

        They never change, so the catalog is asked once.
        """
        if table not in self._layouts:
            columns = self.spark.catalog.listColumns(self.name(table))
            bucketed = next((column.name for column in columns if column.isBucket), None)
            buckets = self._buckets(self._catalog_folder(table)) if bucketed else 0
            self._layouts[table] = [column.name for column in columns if column.isPartition], bucketed, buckets
        return self._layouts[table]

    def _arranged(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` in the table's columns, with the rows of a bucket in one task, so that it gets one file.

        Rows without the bucketed column stay where they are: they may be many, and joins skip their files.
        """
        rows = df.select(*self.read(table).columns)
        _, bucket, buckets = self._layout(table)
        if not bucket:
            return rows
        return rows.where(F.col(bucket).isNotNull()).repartition(buckets, bucket).unionAll(rows.where(F.col(bucket).isNull()))

    def _catalog_folder(self, table: str) -> str:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        return described.where("col_name = 'Location'").first().data_type

    def _path(self, folder: str):
        """``folder`` as a Hadoop path, and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Whether there is a file or folder at ``path``, in any storage that Spark can read."""
        place, fs = self._path(path)
        return fs.exists(place)

    @contextmanager
    def exclusive(self, job: str, hours: float = LEASE_HOURS) -> Iterator[None]:
        """Hold the lease of ``job`` on this root; raise :class:`RunInProgressError` if another run holds it.

        The lease is a new file, which the storage must create exclusively, as
        HDFS and local disks do. It goes when the run ends. That of a run that
        died blocks others until it is ``hours`` old or deleted by hand. The
        thread that holds a lease may take it again.
        """
        holder = (job, get_ident())
        if holder in self._leases:
            yield
            return
        folder, fs = self._path(f"{self.root}/_leases/{job}")
        others = sorted(fs.listStatus(folder), key=lambda f: f.getPath().getName()) if fs.exists(folder) else []
        number = int(others[-1].getPath().getName()) + 1 if others else 0
        expired = (time.time() - hours * 3600) * 1000
        running = [f.getPath() for f in others if f.getModificationTime() > expired]
        lease, _ = self._path(f"{self.root}/_leases/{job}/{number:012d}")
        if running or not self._create_new(fs, lease):
            file = (running or [lease])[-1].toString()
            raise RunInProgressError(f"another run of {job} is at work; if it died, delete {file}")
        self._leases.add(holder)
        try:
            yield
        finally:
            self._leases.discard(holder)
            fs.delete(lease, False)

    @staticmethod
    def _create_new(fs, path) -> bool:
        """Create an empty file; return False if another process was faster."""
        try:
            return fs.createNewFile(path)
        except Exception:
            if fs.exists(path):
                return False
            raise

    def _records(self, table: str) -> list[str]:
        """Names of the files that record the table's folders, oldest first: ``<number>-<folder>``."""
        path, fs = self._path(f"{self.location(table)}/_current")
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    def _recorded_folder(self, table: str) -> str | None:
        records = self._records(table)
        return f"{self.location(table)}/{records[-1].partition('-')[2]}" if records else None

    def _record_folder(self, table: str, folder: str) -> None:
        records = self._records(table)
        number = int(records[-1].partition("-")[0]) + 1 if records else 0
        path, fs = self._path(f"{self.location(table)}/_current/{number:012d}-{folder.rpartition('/')[2]}")
        fs.create(path, False).close()

    def table_location(self, table: str) -> str:
        """The folder the table currently reads from."""
        return self._recorded_folder(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def append(self, table: str, df: DataFrame, resume: bool = False) -> None:
        """Append ``df`` (columns matched by name) in one distributed write.

        The partitions that a partitioned table gains must be new. With
        ``resume``, those that an earlier, stopped attempt added stay as they are.
        """
        partition_by, *_ = self._layout(table)
        if not partition_by:
            df.select(*self.read(table).columns).write.insertInto(self.name(table))
            self._refresh(table)
            return
        self.add(table, self.write_addition(table, df), resume)

    def write_addition(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as new partitions of ``table`` that nobody reads until :meth:`add`; return their folder."""
        return self._write_folder(table, df)

    def add(self, table: str, folder: str, resume: bool = False) -> None:
        """Move the partitions in ``folder``, which :meth:`write_addition` returned, into ``table``; see :meth:`append`."""
        source, fs = self._path(folder)
        for status in fs.listStatus(source):
            name = status.getPath().getName()
            if not status.isDirectory():
                continue
            target, _ = self._path(f"{self.table_location(table)}/{name}")
            there = fs.exists(target)
            if (there and not resume) or not (there or fs.rename(status.getPath(), target)):
                raise OSError(f"could not add {name} to {table}")
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS PARTITION ({_partition_spec(name)})")
        fs.delete(source, True)
        self._refresh(table)

    def _write_folder(self, table: str, df: DataFrame) -> str:
        """Write ``df`` in the layout of ``table`` to a new folder, which it returns."""
        partition_by, bucket, buckets = self._layout(table)
        folder = self._new_folder(table, buckets)
        self._made.add(folder)
        if not bucket:
            rows = df.select(*self.read(table).columns)
            if partition_by:
                # Rows of one partition come together in files of a good size, however many or few they are.
                shuffled = min(MOST_UNSORTED_PARTITIONS, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
                rows = rows.hint("rebalance", shuffled, *[F.col(name) for name in partition_by])
            writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(*partition_by)
            writer.mode("errorifexists").parquet(folder)
            return folder
        # Spark writes buckets only into catalog tables, so the folder is one for as long as it is written.
        rows = self._arranged(table, df)
        name = f"{self.name(table)}_{uuid.uuid4().hex[:8]}"
        self._create(name, self.read(table).schema, partition_by, (bucket, buckets), folder)
        try:
            rows.write.insertInto(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")
        path, fs = self._path(folder)
        fs.mkdirs(path)
        return folder

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the whole content of ``table`` with ``df``, even when ``df`` is empty.

        The new content is written to a new folder first; only after that write
        has committed does the table switch to it.
        """
        self.publish(table, self.write_replacement(table, df))

    def write_replacement(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as new content of ``table`` that nobody reads until :meth:`publish`; return its folder."""
        return self._write_folder(table, df)

    def write_additions(self, table: str, df: DataFrame) -> dict[str, str]:
        """As :meth:`write_addition`, but one folder per partition of ``table`` (it has one partition column), by its value."""
        whole = self._write_folder(table, df)
        return {value: self._set_apart(table, whole, name, name) for value, name in self._partition_folders(whole)}

    def write_replacements(self, table: str, df: DataFrame, by: str, values: Iterable[int]) -> dict[int, str]:
        """As :meth:`write_replacement`, for each of the ``values`` of column ``by`` in one distributed write.

        ``table`` has no partitions. A value without rows gets an empty folder.
        """
        whole = self._new_folder(table)
        rows = df.select(*self.read(table).columns, by).hint("rebalance", F.col(by))
        rows.write.partitionBy(by).mode("errorifexists").parquet(whole)
        found = {int(value): self._set_apart(table, whole, name) for value, name in self._partition_folders(whole)}
        for value in values:
            if value not in found:
                found[value] = self._new_folder(table)
                path, fs = self._path(found[value])
                fs.mkdirs(path)
                self._made.add(found[value])
        return found

    def _partition_folders(self, folder: str) -> list[tuple[str, str]]:
        """Value and name of each folder ``<column>=<value>`` in ``folder``."""
        path, fs = self._path(folder)
        names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
        return [(unquote(name.partition("=")[2]), name) for name in names if "=" in name]

    def _set_apart(self, table: str, whole: str, name: str, inside: str = "") -> str:
        """Move the folder ``name`` in ``whole`` to a new folder of ``table``, or to ``inside`` it; return the new folder."""
        folder = self._new_folder(table, self._buckets(whole))
        source, fs = self._path(f"{whole}/{name}")
        if inside:
            fs.mkdirs(self._path(folder)[0])
        if not fs.rename(source, self._path(f"{folder}/{inside}" if inside else folder)[0]):
            raise OSError(f"could not move {name} to {folder}")
        self._made.add(folder)
        return folder

    def publish(self, table: str, folder: str) -> None:
        """Let ``table`` read from ``folder``, which :meth:`write_replacement` returned."""
        before = self.table_location(table)
        self._read_from(table, folder)
        try:
            self._record_folder(table, folder)
        except Exception:
            self._read_from(table, before)
            raise
        self._replaced.pop(folder, None)
        if before in self._made and before != folder:
            self._replaced[before] = (table, time.monotonic())
        self._remove_replaced()

    def _remove_replaced(self) -> None:
        """Delete the copies that this warehouse made and replaced over ``keep_hours`` ago, and their records."""
        for folder, (table, since) in list(self._replaced.items()):
            # Another thread may be removing the same copy.
            if time.monotonic() - since < self.keep_hours * 3600 or not self._replaced.pop(folder, None):
                continue
            self._made.discard(folder)
            records = [name for name in self._records(table) if name.partition("-")[2] == folder.rpartition("/")[2]]
            for old in (*(f"{self.location(table)}/_current/{name}" for name in records), folder):
                path, fs = self._path(old)
                fs.delete(path, True)

    def _read_from(self, table: str, folder: str) -> None:
        """Point the catalog's table, and its partitions if it has any, at ``folder``."""
        name = self.name(table)
        partition_by, *_ = self._layout(table)
        if partition_by:
            old = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
            if old:
                # The table doesn't own its files, so this only makes the catalog forget the partitions.
                specs = ", ".join(f"PARTITION ({_partition_spec(row.partition)})" for row in old)
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self._refresh(table)

    def take_back(self, table: str, column: str, value: str) -> None:
        """Remove the partition ``column = value``, which the calling run made and has to undo.

        ``value`` is a generated id of letters, digits and hyphens.
        """
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({column} = '{value}')")
        path, fs = self._path(f"{self.table_location(table)}/{column}={value}")
        fs.delete(path, True)
        self._refresh(table)

    def has_partition(self, table: str, column: str, value: str) -> bool:
        """Whether ``table`` holds any row with ``column = value`` (a pruned partition read)."""
        return bool(self.read(table).where(F.col(column) == F.lit(value)).limit(1).count())

    def partitions(self, table: str, prefix: str = "") -> DataFrame:
        """The values of a table's one partition column, as column value after ``prefix``, from the catalog alone."""
        shown = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}")
        escaped = F.replace(F.substring_index("partition", "=", -1), F.lit("+"), F.lit("%2B"))
        return shown.select(F.concat(F.lit(prefix), F.url_decode(escaped)).alias("value"))

    def has_rows(self, table: str) -> bool:
        return bool(self.read(table).limit(1).count())

    def append_once(self, table: str, df: DataFrame, column: str, value: str) -> bool:
        """Append ``df`` (every row has ``column = value``) unless the table has rows with that value.

        Files of a committed append are never rewritten, so a file stream
        reading the table sees each row once even when a load is retried.
        Returns whether it wrote.
        """
        if self.has_partition(table, column, value):
            return False
        self.append(table, df, resume=True)
        return True

    def compact(self, table: str, max_files: int) -> bool:
        """Rewrite an unpartitioned ``table`` in files of a good size once it has more than ``max_files`` small ones.

        Bookkeeping tables gain a small file per append; compacting through
        :meth:`replace` keeps reads cheap and is as safe as any replacement. A
        small table becomes one file, and a large one is written by many tasks.
        Returns whether it rewrote.
        """
        path, fs = self._path(self.table_location(table))
        sizes = [f.getLen() for f in fs.listStatus(path) if f.getPath().getName().startswith("part-")]
        if sum(size < SMALL_FILE_BYTES for size in sizes) <= max_files:
            return False
        self.replace(table, self.read(table).hint("rebalance"))
        return True

    def overwrite_partitions(self, table: str, df: DataFrame, column: str, values: list[str]) -> None:
        """Replace the partitions ``column`` = each of ``values`` by the rows of ``df``, which has no others.

        ``df`` must not read the table. Writing the same partitions again gives
        the same content, so a stopped call can be repeated.
        """
        rows = df.select(*self.read(table).columns)
        rows.write.option("partitionOverwriteMode", "dynamic").insertInto(self.name(table), overwrite=True)
        filled = {row[0] for row in df.select(column).distinct().collect()}
        plain = [f"CAST(NULL AS {f.dataType.simpleString()})" for f in rows.schema.fields if f.name != column]
        for value in sorted(set(values) - filled):
            spec = _partition_spec(f"{column}={value}")
            self.spark.sql(f"INSERT OVERWRITE {self.name(table)} PARTITION ({spec}) SELECT {', '.join(plain)} WHERE false")
        self._refresh(table)

    def _refresh(self, table: str) -> None:
        """Drop this session's cached file listing of ``table``.

        A write through another session (a micro-batch runs in a clone of the
        stream's session) refreshes only that session's cache; without this,
        reads through the warehouse could miss the new files.
        """
        self.spark.catalog.refreshTable(self.name(table))
