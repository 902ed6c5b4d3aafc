"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place destroys the old table before the new one is complete.
Instead, every write goes to a new folder and is committed by a small version file that lists the
table's folders. A job that fails before the commit leaves the previous version intact, and readers
never see a partial write. Each table supports only one writer at a time.

Small updates are merge-on-read: a *patch* stores only the changed rows and the keys of the rows they supersede.
Reads exclude superseded rows with an anti join until :meth:`Table.compact` merges the patches.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wakeline.operators.skew import repartition_by_range, estimate_sort_partitions
from wakeline.session import clone_session
from wakeline.sources.files import StoragePath, ManagedFolder
from wakeline.sources.scratch import new_scratch_path

# Compaction merges loads below this size into files of roughly _MIN_FILE_BYTES or more.
SMALL_LOAD_BYTES = 256 << 20
_MIN_FILE_BYTES = 8 << 20

# A row group is the smallest unit of a file that a task can read.
_ROW_GROUP_BYTES = 8 << 20
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": _ROW_GROUP_BYTES,
}
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": _ROW_GROUP_BYTES,
    "spark.sql.files.openCostInBytes": _ROW_GROUP_BYTES // 32,
}

RowSelector = Callable[[DataFrame], DataFrame]

_BASE_LABEL = "(base)"
_BATCH_LABEL = re.compile(r"\(batch (\d+)\)")


def batch_label(batch_id: int) -> str:
    """Return the label for a micro-batch. Batches arrive in order, so a table only needs to track the latest."""
    return f"(batch {batch_id})"


def _covers_label(committed: str, label: str) -> bool:
    last_batch = _BATCH_LABEL.fullmatch(committed)
    batch = _BATCH_LABEL.fullmatch(label)
    return (
        int(batch[1]) <= int(last_batch[1])
        if last_batch and batch
        else committed == label
    )


def _new_id() -> str:
    return uuid4().hex[:12]


def _schema_to_json(schema: StructType) -> str:
    # Drop column metadata, such as hot keys: it describes one DataFrame and would go stale here.
    return (
        StructType([StructField(column.name, column.dataType) for column in schema])
        .toNullable()
        .json()
    )


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by ``column``, derived from ``expression``. A partition's files hold separate ``sort_by`` ranges."""

    column: str
    expression: str
    sort_by: Sequence[str]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values. Their number is bounded by the date range or shard count."""
        return [
            name
            for (name,) in df.selectExpr(f"string({self.expression})")
            .distinct()
            .collect()
        ]

    def with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, F.expr(self.expression))

    def deal(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        """Add the partition column and repartition by range for a sorted write. Set ``tasks`` for large tables."""
        # Range partitioning merges small partitions and splits skewed ones. The source partition ID splits duplicates.
        salted = self.with_partition(df).withColumn("_origin", F.spark_partition_id())
        return repartition_by_range(
            salted, tasks, self.column, *self.sort_by, "_origin"
        ).drop("_origin")


def partition_by_day(
    time_column: str, lookup_columns: Sequence[str] = ("mmsi",)
) -> PartitionLayout:
    """Return a daily layout, so time range queries can prune partitions and vessel lookups can skip files."""
    return PartitionLayout(
        "utc_date", f"date({time_column})", (*lookup_columns, time_column)
    )


def partition_by_key(key: str, shards: int = 8) -> PartitionLayout:
    """Return a layout that is hash-partitioned and sorted by ``key``, for tables with one row per key."""
    return PartitionLayout("shard", f"pmod(xxhash64({key}), {shards})", (key,))


@dataclass(frozen=True)
class Patch:
    """New rows by partition, plus delete keys. Older ``stored`` rows that match a ``gone`` key are superseded."""

    folders: Mapping[str, str]
    keys_folder: str
    keys_schema: str
    matches: str


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its folders by partition or load, its patches, and the labels of its committed changes.

    ``version_id`` identifies the logical content, so compaction does not change it.
    """

    schema: str
    layout: PartitionLayout | None = None
    folders: Mapping[str, str] = field(default_factory=dict)
    labels: Sequence[str] = ()
    patches: Sequence[Patch] = ()
    version_id: str = field(default_factory=_new_id)
    number: int = 0

    @classmethod
    def parse(cls, text: str) -> TableVersion:
        fields = json.loads(text)
        patches = [Patch(**patch) for patch in fields.get("patches", ())]
        return cls(
            **fields
            | {
                "layout": fields["layout"] and PartitionLayout(**fields["layout"]),
                "patches": patches,
            }
        )

    def struct(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))

    def includes(self, label: str) -> bool:
        return any(_covers_label(committed, label) for committed in self.labels)

    def changed(self, label: str | None, **changes) -> TableVersion:
        labels = (
            [
                *(prior for prior in self.labels if not _covers_label(label, prior)),
                label,
            ]
            if label
            else self.labels
        )
        return replace(self, labels=labels, version_id=_new_id(), **changes)

    def generations(self) -> list[Mapping[str, str]]:
        """Return the data folders by generation: the base data first, then each patch in order."""
        return [self.folders, *(patch.folders for patch in self.patches)]

    def row_folders(self) -> list[str]:
        return [folder for folders in self.generations() for folder in folders.values()]

    def is_superseded(self) -> str:
        return f"gone.generation > stored.generation AND {self.patches[0].matches}"


class Table:
    """A named table in a warehouse. Every call looks up its latest version."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.name = name
        self.location = warehouse.location / name

    @property
    def qualified_name(self) -> str:
        return f"{self.warehouse.namespace}.{self.name}"

    def current(self) -> TableVersion | None:
        """Return the latest version, if any. Numbers are contiguous, so an exponential search avoids a file listing."""
        upper = 1
        while self._version_file(upper).exists():
            upper *= 2
        if upper == 1:
            return None
        first_missing = bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda n: not self._version_file(n).exists(),
        )
        return TableVersion.parse(self._version_file(first_missing - 1).read_text())

    def version(self) -> TableVersion:
        """Return the latest version, or raise ``LookupError`` if the table does not exist."""
        version = self.current()
        if version is None:
            raise LookupError(f"Table {self.qualified_name} has not been built")
        return version

    def exists(self) -> bool:
        return self.current() is not None

    def includes(self, label: str) -> bool:
        """Return whether the change with this label has been committed to the table."""
        version = self.current()
        return version is not None and version.includes(label)

    def read(
        self,
        partitions: Collection[str] | None = None,
        row_filter: RowSelector = lambda df: df,
    ) -> DataFrame:
        """Read the current version, optionally restricted to the named partitions or appended loads.

        ``row_filter`` is applied before the anti join against the delete keys. It must preserve all columns.
        """
        return self._rows(self.version(), partitions, "anti", row_filter)

    def read_in_small_splits(self) -> DataFrame:
        """Read the whole table at about one row group per task, for jobs whose tasks sort their entire input."""
        session = clone_session(self.spark, _SMALL_SPLIT_SETTINGS)
        return Warehouse(session, self.warehouse.location.path)[self.name].read()

    def read_load(self, label: str, label_column: str) -> DataFrame:
        """Read one load, even after compaction, from a table that stores the load label in ``label_column``."""
        return self.read([label] if label in self.version().folders else None).filter(
            F.col(label_column) == label
        )

    def read_days(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read the days from ``start`` to ``end``, inclusive, of a table that uses :func:`partition_by_day`."""
        first, last = (bound and bound.isoformat()[:10] for bound in (start, end))
        days = {day for folders in self.version().generations() for day in folders}
        return self.read(
            [day for day in days if (first or day) <= day <= (last or day)]
        )

    def create(self, schema: StructType) -> None:
        """Commit an empty first version of the table."""
        self._commit(None, TableVersion(_schema_to_json(schema)))

    def replace(
        self,
        df: DataFrame,
        layout: PartitionLayout | None = None,
        labels: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``. ``labels`` identify the changes that it already includes."""
        previous = self.current()
        folders = (
            self._write(layout.deal(df), layout)
            if layout
            else {_BASE_LABEL: self._write_whole(df)}
        )
        self._commit(
            previous, TableVersion(_schema_to_json(df.schema), layout, folders, labels)
        )

    def replace_dealt(
        self,
        partitioned_df: DataFrame,
        layout: PartitionLayout,
        labels: Sequence[str] = (),
    ) -> None:
        """Like :meth:`replace`, but without repartitioning. The input must already have the partition column."""
        previous = self.current()
        schema = _schema_to_json(partitioned_df.drop(layout.column).schema)
        self._commit(
            previous,
            TableVersion(schema, layout, self._write(partitioned_df, layout), labels),
        )

    def append(self, df: DataFrame, label: str) -> bool:
        """Idempotently append a load in the table's schema. Skip it and return False if its label is committed."""
        previous = self.current()
        version = previous or TableVersion(_schema_to_json(df.schema))
        if version.includes(label):
            return False
        if version.layout:
            raise ValueError(
                f"{self.qualified_name} is partitioned; patch it instead of appending"
            )
        if label in version.folders:
            raise ValueError(f"The label {label!r} is reserved")
        folder = self._write_whole(df.to(version.struct()))
        self._commit(
            previous, version.changed(label, folders={**version.folders, label: folder})
        )
        return True

    def patch(
        self,
        df: DataFrame,
        delete_keys: DataFrame,
        label: str | None = None,
        onward: str = "",
        tasks: int | None = None,
    ) -> None:
        """Add ``df`` to a partitioned table, superseding the existing rows that match ``delete_keys``.

        Keys must be non-null and have the same columns in every patch. The key column named by ``onward``
        matches with ``>=`` instead of ``=``. No existing data file is read or rewritten. ``tasks`` is
        passed to :meth:`PartitionLayout.deal`.
        """
        previous = self.version()
        keys = delete_keys.columns
        condition = " AND ".join(
            f"stored.{key} {'>=' if key == onward else '='} gone.{key}" for key in keys
        )
        if not previous.layout or any(
            patch.matches != condition for patch in previous.patches
        ):
            raise ValueError(
                f"{self.qualified_name} needs a layout, and patches that all have the same keys"
            )
        folders = self._write(
            previous.layout.deal(df.to(previous.struct()), tasks), previous.layout
        )
        patch = Patch(
            folders,
            self._write_whole(delete_keys, "keys"),
            delete_keys.schema.toNullable().toDDL(),
            condition,
        )
        self._commit(
            previous, previous.changed(label, patches=[*previous.patches, patch])
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        layout: PartitionLayout,
        label: str | None = None,
    ) -> None:
        """Insert or overwrite rows by ``keys``, which must be non-null."""
        if self.exists():
            self.patch(df, df.select(*keys), label)
        else:
            self.replace(df, layout, [label] if label else [])

    def compact(self, min_reduction: int = 1) -> None:
        """Merge patches or small loads if doing so reduces their number by at least ``min_reduction``.

        Only partitions affected by patches are rewritten. The table's content and labels are unchanged.
        """
        previous = self.version()
        if previous.layout and len(previous.patches) >= min_reduction:
            partitions_with_deletes = previous.layout.partitions_of(
                self._rows(previous, None, "semi")
            )
            to_compact = {
                *partitions_with_deletes,
                *(name for patch in previous.patches for name in patch.folders),
            }
            folders = [
                folder
                for gen in previous.generations()
                for name, folder in gen.items()
                if name in to_compact
            ]
            tasks = estimate_sort_partitions(
                self.spark,
                self.spark.read.schema(previous.struct()).parquet(*folders).count(),
            )
            compacted = self._write(
                previous.layout.deal(self.read(to_compact), tasks), previous.layout
            )
        elif (
            not previous.layout
            and len(to_compact := self._small_loads(previous, min_reduction))
            > min_reduction
        ):
            num_files = (
                sum(
                    StoragePath(self.spark, previous.folders[name]).size()
                    for name in to_compact
                )
                // _MIN_FILE_BYTES
            )
            compacted = {
                f"(loads {_new_id()})": self._write_whole(
                    self.read(to_compact).coalesce(max(num_files, 1))
                )
            }
        else:
            return
        unchanged = {
            name: folder
            for name, folder in previous.folders.items()
            if name not in to_compact
        }
        self._commit(
            previous, replace(previous, folders=unchanged | compacted, patches=[])
        )

    def adopt(self, folder: str, schema: StructType) -> None:
        """Replace the table with existing Parquet data, without copying it."""
        folders = {_BASE_LABEL: StoragePath(self.spark, folder).absolute().path}
        self._commit(
            self.current(), TableVersion(_schema_to_json(schema), folders=folders)
        )

    def mirror(self, source: Table) -> None:
        """Replace the table with a shallow clone of the current version of ``source``. No data is copied."""
        self._commit(self.current(), source.version())

    def publish(
        self, comment: str = "", columns: str = "*", analyze: bool = False
    ) -> None:
        """Expose the current version to SQL users as the view :attr:`qualified_name`.

        Each version gets its own external catalog table, so the view switches atomically. The previous
        version's table is retained for queries that have already been planned against it.
        """
        version = self.version()
        table = self.catalog_table()
        self.warehouse.create_namespace()
        partition_column = version.layout.column if version.layout else "load_id"
        self._register(
            table,
            version.struct().toDDL(),
            partition_column,
            version.generations(),
            comment,
        )
        if analyze:
            self.spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
        query = f"SELECT * EXCEPT (generation) FROM {table} stored"
        if version.patches:
            key_folders = [
                {},
                *({_BASE_LABEL: patch.keys_folder} for patch in version.patches),
            ]
            self._register(
                f"{table}_gone",
                version.patches[0].keys_schema,
                partition_column,
                key_folders,
                "Keys of superseded rows",
            )
            query += f" ANTI JOIN {table}_gone gone ON {version.is_superseded()}"
        view = f"{self.qualified_name} COMMENT {_quote_sql_string(comment)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM ({query})"
        )
        self.drop_catalog_tables(keep_versions=2)

    def catalog_table(self) -> str:
        """Return the name of the external table that backs the view once the current version is published."""
        version = self.version()
        return f"{self.qualified_name}_v{version.number}_{version.version_id}"

    def drop_catalog_tables(self, keep_versions: int) -> None:
        """Drop the external tables of all but the latest ``keep_versions`` published versions. No files are deleted."""
        entries = self.spark.sql(
            f"SHOW TABLES IN {self.warehouse.namespace} LIKE '{self.name}_v*'"
        ).collect()
        matches = (
            re.fullmatch(rf"{self.name}_v(\d+)_[0-9a-f]{{12}}(_gone)?", entry.tableName)
            for entry in entries
        )
        version_by_table = {match[0]: int(match[1]) for match in matches if match}
        published = sorted(
            {
                number
                for number in version_by_table.values()
                if number <= self.version().number
            }
        )
        for name, number in version_by_table.items():
            if number in published[:-keep_versions]:
                self.spark.sql(f"DROP TABLE {self.warehouse.namespace}.{name}")

    def new_folder(self, prefix: str = "rows") -> str:
        """Return a unique path for new table data, and track it for cleanup."""
        self.warehouse.own_folders.append(
            folder := (self.location / "data").new_folder(prefix)
        )
        return folder.path

    def unused_folders(self) -> list[str]:
        """List this table's superseded or uncommitted folders, or their partitions, that no table now references."""
        versions = [table.version() for table in self.warehouse.tables()]
        in_use = {folder for version in versions for folder in version.row_folders()}
        in_use |= {
            patch.keys_folder for version in versions for patch in version.patches
        }
        in_use_parents, folders = {folder.rpartition("/")[0] for folder in in_use}, []
        for output in (
            self.location / "data" / name for name in (self.location / "data").names()
        ):
            folders += (
                [output / name for name in output.names()]
                if output.path in in_use_parents
                else [output]
            )
        return [folder.path for folder in folders if folder.path not in in_use]

    def _rows(
        self,
        version: TableVersion,
        partitions: Collection[str] | None,
        join_type: str,
        row_filter: RowSelector = lambda df: df,
    ) -> DataFrame:
        def read_generation(
            number: int, schema: StructType | str, folders: list[str]
        ) -> DataFrame:
            return (
                self.spark.read.schema(schema)
                .parquet(*folders)
                .withColumn("generation", F.lit(number))
            )

        paths = [
            [
                gen[name]
                for name in sorted(gen)
                if partitions is None or name in partitions
            ]
            for gen in version.generations()
        ]
        if not version.patches:
            return row_filter(
                self.spark.read.schema(version.struct()).parquet(*paths[0])
            )
        stored = (
            read_generation(number, version.struct(), folders)
            for number, folders in enumerate(paths)
        )
        delete_keys = (
            read_generation(n, patch.keys_schema, [patch.keys_folder])
            for n, patch in enumerate(version.patches, 1)
        )
        stored = row_filter(reduce(DataFrame.union, stored)).alias("stored")
        delete_keys = reduce(DataFrame.union, delete_keys).alias("gone")
        return stored.join(
            delete_keys, F.expr(version.is_superseded()), join_type
        ).drop("generation")

    def _small_loads(self, version: TableVersion, min_reduction: int) -> list[str]:
        loads = version.folders if len(version.folders) > min_reduction else {}
        return [
            name
            for name, folder in loads.items()
            if StoragePath(self.spark, folder).size() < SMALL_LOAD_BYTES
        ]

    def _register(
        self,
        table: str,
        schema_ddl: str,
        partition_column: str,
        generations: Sequence[Mapping],
        comment: str,
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}, {partition_column} string, generation int) USING parquet"
            f" PARTITIONED BY ({partition_column}, generation) LOCATION {_quote_sql_string(self.location.path)} COMMENT {_quote_sql_string(comment)}"
        )
        partitions = " ".join(
            f"PARTITION ({partition_column} = {_quote_sql_string(name)}, generation = {number}) LOCATION {_quote_sql_string(folder)}"
            for number, folders in enumerate(generations)
            for name, folder in folders.items()
        )
        if partitions:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")

    def _version_file(self, number: int) -> StoragePath:
        return self.location / "versions" / f"{number:010d}.json"

    def _write_whole(self, df: DataFrame, prefix: str = "rows") -> str:
        folder = self.new_folder(prefix)
        df.write.options(**_PARQUET_OPTIONS).parquet(folder)
        return folder

    def _write(
        self, partitioned_df: DataFrame, layout: PartitionLayout
    ) -> dict[str, str]:
        folder = StoragePath(self.spark, self.new_folder())
        sorted_df = partitioned_df.sortWithinPartitions(layout.column, *layout.sort_by)
        sorted_df.write.options(**_PARQUET_OPTIONS).partitionBy(layout.column).parquet(
            folder.path
        )
        return {name.partition("=")[2]: (folder / name).path for name in folder.names()}

    def _commit(self, previous: TableVersion | None, version: TableVersion) -> None:
        number = previous.number + 1 if previous else 1
        self._version_file(number).create_text(
            json.dumps(asdict(replace(version, number=number)))
        )


class Warehouse:
    """A collection of tables stored under one folder and published in one catalog namespace."""

    def __init__(self, spark: SparkSession, folder: str, namespace: str = "wakeline"):
        if not namespace.isidentifier():
            raise ValueError(f"{namespace!r} is not a valid namespace")
        self.spark = spark
        self.location = StoragePath(spark, folder).absolute()
        self.namespace = namespace
        self.own_folders: list[ManagedFolder] = []

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch storage, whose files are deleted when the application ends.

        It publishes under a unique namespace, which remains listed afterwards if the catalog is persistent.
        """
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"wakeline_{uuid4().hex[:12]}"
        )

    def __getitem__(self, name: str) -> Table:
        return Table(self, name)

    def tables(self) -> list[Table]:
        return [
            table
            for table in map(self.__getitem__, self.location.names())
            if table.exists()
        ]

    def dispose(self) -> list[str]:
        """Delete the unused folders written by this instance, and return the remaining unused folders.

        Folders from earlier runs may still have readers that this run cannot detect, so they are left to
        the storage lifecycle policy.
        """
        unused = {
            folder for table in self.tables() for folder in table.unused_folders()
        }
        for folder in (
            entry for output in self.own_folders for entry in (*output.parts(), output)
        ):
            if folder.path in unused:
                folder.remove()
                unused.remove(folder.path)
        return sorted(unused)

    def create_namespace(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {_quote_sql_string(self.location.path)}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
