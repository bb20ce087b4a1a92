"""Versioned Parquet tables and saved models under a shared root directory.

Overwriting a Parquet directory deletes its contents first, so a failed write loses the table. Instead, each write
goes to new directories and is then committed with a numbered manifest listing the table's directories. A failed or
cancelled job leaves the previous version intact, and only fully written tables are visible.

Files are never deleted; :meth:`Warehouse.superseded_paths` lists the paths that an external retention job can
remove. Each table is expected to have one writer at a time.
"""

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from posixpath import dirname
from string import Formatter
from typing import Any, Protocol
from uuid import NAMESPACE_OID, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.functions.columns import column, quote, quote_all, sql_text
from featureworks.session import run_concurrently
from featureworks.sources.files import list_paths, read_json, write_json
from featureworks.sources.layout import AS_READ, REBALANCED, Layout
from featureworks.sources.scratch import new_scratch_path
from featureworks.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

VALID_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")

# Directory layout: [in_partition=<value>/]from_write=<id>[/in_batch=<id>]. Data files contain all table columns.
PARTITION = "in_partition"
WRITE_COLUMN = "from_write"
BATCH_COLUMN = "in_batch"
VERSION_FILE_GLOB = "version-*.json"

# Used for partitioned tables, which are the largest. Parquet v2 delta-encodes IDs and timestamps.
PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class MissingTableError(LookupError):
    """Raised when a required table or model has not been written by an upstream job."""


class TableExistsError(FileExistsError):
    """Raised when a write-once table already exists."""


class Saveable(Protocol):
    """A fitted model or preprocessing step that can be saved."""

    def save(self, spark: SparkSession, folder: str) -> None: ...


@dataclass(frozen=True)
class _Version:
    """Manifest for one version of a table or model. A model has a single directory and no schema.

    A streaming table also has a single directory, to which new batches are appended.
    """

    folders: list[str]
    schema: dict | None = None
    partition_by: str | None = None
    frozen: bool = False


class Warehouse:
    """Manages the tables under ``root``. If ``schema`` is set, each is registered in the catalog as ``schema.name``."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @classmethod
    def scratch(
        cls, spark: SparkSession, prefix: str, schema: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, prefix), schema)

    def create_schema(self) -> None:
        """Create the catalog schema if one is configured and does not exist yet."""
        if self.schema:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quote(self.schema)} LOCATION {sql_text(self.root)}"
            )

    def exists(self, name: str) -> bool:
        """Return whether a committed table or model with this name exists."""
        return self._latest(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table. Later writes do not affect the returned DataFrame."""
        return self._scan(name, self._current(name))

    def sql(self, text: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a SQL query with ``{name}`` placeholders for warehouse tables and ``:name`` for named parameters."""
        table_names = {field for _, field, _, _ in Formatter().parse(text) if field}
        return self.spark.sql(
            text, args, **{name: self.read(name) for name in table_names}
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        layout: Layout = REBALANCED,
    ) -> DataFrame:
        """Create or replace a table and return it. ``df`` may read from the table being replaced."""
        return self._scan(name, self._store(name, df, partition_by, layout))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Replace independent tables concurrently and return them in input order."""
        return run_concurrently(
            self.spark, (partial(self.replace, *table) for table in tables.items())
        )

    def create_empty(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create or replace a table with the given schema and no rows."""
        self._commit(name, _Version([], schema.toNullable().jsonValue(), partition_by))

    def snapshot(self, name: str, tag: str) -> str:
        """Copy the table to an immutable snapshot, ``<name>_<tag>``, and return its name. It can still be dropped."""
        snapshot_name = f"{name}_{tag}"
        if self.exists(snapshot_name):
            raise TableExistsError(f"'{snapshot_name}' exists already in {self.root}")
        self._store(
            snapshot_name,
            self.read(name),
            self._current(name).partition_by,
            AS_READ,
            frozen=True,
        )
        return snapshot_name

    def append(
        self, name: str, df: DataFrame, idempotency_key: str | None = None
    ) -> int:
        """Append rows and return their count. Column names match case-insensitively; missing columns become null.

        Rows previously appended with the same ``idempotency_key`` are replaced, so retries do not create duplicates.
        """
        version = self._current(name)
        suffix = (
            uuid4()
            if idempotency_key is None
            else uuid5(NAMESPACE_OID, idempotency_key)
        ).hex
        new_folders = self._write(
            name,
            _conform_to_schema(df, name, version),
            version.partition_by,
            REBALANCED,
            suffix,
        )
        retained_folders = [
            folder for folder in version.folders if not folder.endswith(suffix)
        ]
        self._commit(name, replace(version, folders=retained_folders + new_folders))
        return self._scan(name, replace(version, folders=new_folders)).count()

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partitions_to_clear: Iterable[date | int] = (),
        layout: Layout = REBALANCED,
    ) -> None:
        """Atomically overwrite only the partitions present in ``df`` or listed in ``partitions_to_clear``."""
        version = self._current(name)
        new_folders = self._write(
            name, _conform_to_schema(df, name, version), version.partition_by, layout
        )
        replaced_partitions = {
            *map(dirname, new_folders),
            *(f"{PARTITION}={value}" for value in partitions_to_clear),
        }
        retained_folders = [
            folder
            for folder in version.folders
            if dirname(folder) not in replaced_partitions
        ]
        self._commit(name, replace(version, folders=retained_folders + new_folders))

    def stream_folder(self, name: str, schema: StructType) -> str:
        """Return the table's streaming output directory, creating the table if it does not exist."""
        version = self._latest(name)
        if version is None:
            version = _Version(
                [f"{WRITE_COLUMN}={uuid4().hex}"], schema.toNullable().jsonValue()
            )
            # Write an empty batch so the catalog view can resolve its schema before any data arrives.
            create_local_dataframe(self.spark, [], schema).write.parquet(
                self._path(name, *version.folders, f"{BATCH_COLUMN}=-1")
            )
            self._commit(name, version)
        return self._path(name, *version.folders)

    def catalog_name(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        if not self.schema:
            raise ValueError(
                f"the warehouse in {self.root} was given no catalog schema"
            )
        return f"{quote(self.schema)}.{quote(name)}"

    def drop(self, *names: str) -> None:
        """Drop tables or models, ignoring any that do not exist."""
        for name in filter(self.exists, names):
            self._commit(name, None)

    def save_model(self, name: str, model: Saveable) -> str:
        """Save a fitted model and return its directory."""
        folder = f"{WRITE_COLUMN}={uuid4().hex}"
        model.save(self.spark, self._path(name, folder))
        self._commit(name, _Version([folder]))
        return self._path(name, folder)

    def model_folder(self, name: str) -> str:
        """Return the directory of a saved model."""
        return self._path(name, *self._current(name).folders)

    def superseded_paths(self, name: str) -> list[str]:
        """List paths from replaced, dropped or uncommitted versions. Safe to delete once no job is using the table."""
        version = self._latest(name)
        glob_paths = partial(list_paths, self.spark, self._path(name))
        unreferenced = {
            *glob_paths(f"{WRITE_COLUMN}=*"),
            *glob_paths(f"{PARTITION}=*/{WRITE_COLUMN}=*"),
        } - set(version.folders if version else ())
        return [
            self._path(name, path)
            for path in [*sorted(unreferenced), *glob_paths(VERSION_FILE_GLOB)[:-1]]
        ]

    def _path(self, name: str, *parts: str) -> str:
        if not VALID_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid table name")
        return "/".join((self.root, name, *parts))

    def _latest(self, name: str) -> _Version | None:
        manifest_files = list_paths(self.spark, self._path(name), VERSION_FILE_GLOB)
        manifest = (
            read_json(self.spark, self._path(name, manifest_files[-1]))
            if manifest_files
            else None
        )
        # Ignore the empty "keys" list in legacy manifests.
        return (
            _Version(**dict(item for item in manifest.items() if item != ("keys", [])))
            if manifest
            else None
        )

    def _current(self, name: str) -> _Version:
        version = self._latest(name)
        if version is None:
            raise MissingTableError(
                f"'{name}' is not in {self.root}; run the job that stores it first"
            )
        return version

    def _store(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        layout: Layout,
        frozen: bool = False,
    ) -> _Version:
        folders = self._write(name, df, partition_by, layout)
        version = _Version(folders, df.schema.jsonValue(), partition_by, frozen)
        self._commit(name, version)
        return version

    def _commit(self, name: str, version: _Version | None) -> None:
        previous_version = self._latest(name)
        if version and previous_version and previous_version.frozen:
            raise TableExistsError(
                f"'{name}' in {self.root} is a snapshot, which cannot be changed"
            )
        manifest_files = list_paths(self.spark, self._path(name), VERSION_FILE_GLOB)
        version_number = (
            int(re.sub(r"\D", "", manifest_files[-1])) + 1 if manifest_files else 1
        )
        write_json(
            self.spark,
            self._path(name, f"version-{version_number:09}.json"),
            asdict(version) if version else None,
        )
        log.info("%s %s in %s", "stored" if version else "dropped", name, self.root)
        if self.schema:
            self._publish(name, version)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        layout: Layout,
        suffix: str = "",
    ) -> list[str]:
        """Write ``df`` to new directories ending in ``suffix`` and return their relative paths."""
        write_id = uuid4().hex + suffix
        if partition_by is None:
            df.write.parquet(self._path(name, f"{WRITE_COLUMN}={write_id}"))
            return [f"{WRITE_COLUMN}={write_id}"]
        output_df = layout.deal(df, partition_by).withColumns(
            {PARTITION: column(partition_by), WRITE_COLUMN: F.lit(write_id)}
        )
        if layout.order:
            output_df = output_df.sortWithinPartitions(
                PARTITION, WRITE_COLUMN, *quote_all(layout.order)
            )
        output_df.write.options(**PARQUET_WRITE_OPTIONS).partitionBy(
            PARTITION, WRITE_COLUMN
        ).mode("append").parquet(self._path(name))
        return list_paths(
            self.spark, self._path(name), f"{PARTITION}=*/{WRITE_COLUMN}={write_id}"
        )

    def _scan(self, name: str, version: _Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        folders = [self._path(name, folder) for folder in version.folders]
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        if version.partition_by is None:
            return self.spark.read.schema(schema).parquet(*folders).drop(BATCH_COLUMN)
        # Derive the partition column from the directory names to enable partition pruning.
        schema.add(PARTITION, schema[version.partition_by].dataType).add(
            WRITE_COLUMN, "string"
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._path(name))
            .parquet(*folders)
        )
        return df.withColumn(version.partition_by, F.col(PARTITION)).drop(
            PARTITION, WRITE_COLUMN
        )

    def _publish(self, name: str, version: _Version | None) -> None:
        """Sync the catalog entry with ``version``. The entry is a view, so dropping it does not delete data files."""
        self.create_schema()
        view = self.catalog_name(name)
        if version is None or version.schema is None:
            self.spark.sql(f"DROP VIEW IF EXISTS {view}")
        elif version.folders:
            folder_glob = (
                version.folders[0]
                if len(version.folders) == 1
                else "{" + ",".join(version.folders) + "}"
            )
            source = f"parquet.{quote(self._path(name, folder_glob))}"
            columns = ", ".join(quote_all(StructType.fromJson(version.schema).names))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {source}"
            )
        else:
            null_columns = (
                f"CAST(NULL AS {data_type}) AS {quote(field)}"
                for field, data_type in self._scan(name, version).dtypes
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(null_columns)} WHERE false"
            )


def _conform_to_schema(df: DataFrame, name: str, version: _Version) -> DataFrame:
    schema = StructType.fromJson(version.schema).toNullable()
    unknown_columns = [
        field
        for field in df.columns
        if field.lower() not in map(str.lower, schema.names)
    ]
    if unknown_columns:
        raise ValueError(f"'{name}' has no columns {unknown_columns}")
    return df.to(schema)
