"""Output tables, stored as Parquet directories or as tables in the session catalog.

Concurrent writers to the same table are not supported.
"""

import secrets
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.runtime import checkpoint, run_concurrently, session_settings
from feedgauge.sinks import files
from feedgauge.sources.logs import is_path
from feedgauge.sources.schemas import SchemaError, conform_to_schema

Partition = date | int

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_JOB_ATTEMPT = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class TableLayout:
    """The schema, key and partitioning of a table.

    Attributes:
        columns: Column names and types as a DDL string, as in ``CREATE TABLE``.
        key: Non-null columns that uniquely identify a row, for tables that use `Table.append_missing`.
        partition_by: The partition column, which must be a non-null date or integer.
        is_large: Whether a write to one partition can be too large for a single task.
    """

    columns: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    is_large: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def typed(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from `rows` by name and cast them to the declared types."""
        return rows.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return spark.range(0).select(
            [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
        )


class Table(ABC):
    """Base class for persisted tables. Writes resolve columns by name."""

    def __init__(self, spark: SparkSession, location: str, layout: TableLayout):
        self.spark = spark
        self.location = location
        self.layout = layout
        self.schema = layout.schema
        self._partition_columns = [layout.partition_by] if layout.partition_by else []

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to the given partitions."""
        df = self._load(partitions).select(self.schema.names)
        if partitions is None:
            return df
        # Pass values as strings: date objects reach the JVM through a calendar that lacks some historical dates.
        return df.filter(
            F.col(self.layout.partition_by).isin(
                [str(partition) for partition in partitions]
            )
        )

    def partitions(
        self, candidates: Collection[Partition] | None = None
    ) -> set[Partition]:
        """Return the non-empty partitions, optionally limited to `candidates`."""
        return self._partitions_of(self.read(candidates))

    def append(self, rows: DataFrame) -> None:
        """Append all rows to the table."""
        self._append(self._arranged(rows))

    def missing(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the rows whose key is not in the table. `partitions` and `where` limit the existing rows checked."""
        join_keys = list(self.layout.key)
        existing_df = self.read(partitions)
        return rows.join(
            (existing_df if where is None else existing_df.filter(where)).select(
                join_keys
            ),
            join_keys,
            "left_anti",
        )

    def append_missing(
        self, rows: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Append the rows whose key is not in the table. Existing rows are never updated."""
        self.append(self.missing(rows, partitions))

    def replace_partitions(
        self, rows: DataFrame, covering: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in `rows`, leaving the others untouched.

        `covering` lists the partitions that `rows` were computed for: any of them that no
        longer have rows are truncated. A partition is never visible partially written.
        """
        existing_partitions = self.partitions(covering) if covering else set()
        if existing_partitions:
            rows = checkpoint(rows)
            for partition in existing_partitions - self._partitions_of(rows):
                self._empty_partition(partition)
        self._overwrite_partitions(self._arranged(rows))

    def show_columns(self) -> None:
        """Let readers infer the schema even if the table is empty. A no-op for catalog tables, which store theirs."""

    def _partitions_of(self, rows: DataFrame) -> set[Partition]:
        return {
            row[0] for row in rows.select(self.layout.partition_by).distinct().collect()
        }

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Cast to the table's schema and repartition so that each partition gets a few well-sized files."""
        typed_df = self.layout.typed(rows)
        if self.layout.is_large:
            return typed_df.hint("rebalance", *self._partition_columns)
        if self._partition_columns:
            return typed_df.repartition(
                self.spark.sparkContext.defaultParallelism, *self._partition_columns
            )
        return typed_df

    def _check(self, existing_df: DataFrame, partition_columns: list[str]) -> None:
        conform_to_schema(existing_df, self.schema, f"table {self.location}")
        # A partition overwrite on a differently partitioned table would replace far more data than intended.
        if partition_columns != self._partition_columns:
            expected = self.layout.partition_by or "nothing"
            raise SchemaError(
                f"The table {self.location} must be partitioned by {expected}."
            )

    @abstractmethod
    def create_if_missing(self) -> None:
        """Create the table, or validate the existing one against the declared layout."""

    @abstractmethod
    def state_folder(self) -> str:
        """Return the state directory for jobs that write to the table. It is hidden from the table's readers."""

    @abstractmethod
    def _load(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Load the given partitions. The result may include other partitions as well."""

    @abstractmethod
    def _append(self, rows: DataFrame) -> None:
        """Append rows prepared by `_arranged`."""

    @abstractmethod
    def _overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in rows prepared by `_arranged`."""

    @abstractmethod
    def _empty_partition(self, partition: Partition) -> None:
        """Truncate a partition."""


class FolderTable(Table):
    """A table stored as a directory of Parquet files."""

    def create_if_missing(self) -> None:
        if files.ensure_dir(self.spark, self.location):
            return
        # Sampling one partition is enough to validate the layout.
        partition_paths = self._partition_folders()
        sample_path = max(partition_paths.values(), default=self.location)
        partition_columns = (
            [sample_path.rpartition("/")[2].partition("=")[0]]
            if partition_paths
            else []
        )
        if not self._reader().schema(self.schema).parquet(sample_path).isEmpty():
            self._check(self._reader().parquet(sample_path), partition_columns)

    def state_folder(self) -> str:
        return f"{self.location.rstrip('/')}/_state"

    def show_columns(self) -> None:
        if not self._partition_folders():
            self._empty_partition(date(1970, 1, 1))

    def _load(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        paths = [self.location]
        if partitions is not None:
            # Read the partition paths directly; otherwise Spark lists every file in the table before pruning.
            partition_paths = self._partition_folders()
            paths = [
                partition_paths[value]
                for value in map(str, partitions)
                if value in partition_paths
            ]
        return (
            self._reader().schema(self.schema).parquet(*paths)
            if paths
            else self.layout.no_rows(self.spark)
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("basePath", self.location)

    def _partition_folders(self) -> dict[str, str]:
        """Map each partition value, as a string, to its directory."""
        dir_names = files.glob_names(self.spark, f"{self.location}/*=*")
        return {name.partition("=")[2]: f"{self.location}/{name}" for name in dir_names}

    def _append(self, rows: DataFrame) -> None:
        rows.write.options(**_new_attempt_options()).parquet(
            self.location, mode="append", partitionBy=self._partition_columns
        )

    def _overwrite_partitions(self, rows: DataFrame) -> None:
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.location, mode="overwrite", partitionBy=self._partition_columns
        )

    def _empty_partition(self, partition: Partition) -> None:
        partition_column = self.layout.partition_by
        empty_df = self.layout.no_rows(self.spark).drop(partition_column)
        empty_df.write.parquet(
            f"{self.location}/{partition_column}={partition}", mode="overwrite"
        )


class CatalogTable(Table):
    """A table in the session catalog. Inserts take their options from the session config, not from the writer."""

    def create_if_missing(self) -> None:
        if self.spark.catalog.tableExists(self.location):
            columns = self.spark.catalog.listColumns(self.location)
            self._check(
                self._load(), [column.name for column in columns if column.isPartition]
            )
        else:
            writer = self.layout.no_rows(self.spark).write
            writer.saveAsTable(
                self.location,
                "parquet",
                mode="ignore",
                partitionBy=self._partition_columns,
            )

    def state_folder(self) -> str:
        table = self.spark.catalog.getTable(self.location)
        return f"{self.spark.catalog.getDatabase(table.database).locationUri}/_state/{table.name}"

    def _load(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        self.spark.catalog.refreshTable(self.location)
        return self.spark.table(self.location)

    def _append(self, rows: DataFrame) -> None:
        with session_settings(rows.sparkSession, _new_attempt_options()):
            self._insert(rows, overwrite=False)

    def _overwrite_partitions(self, rows: DataFrame) -> None:
        with session_settings(rows.sparkSession, {_OVERWRITE_MODE: "dynamic"}):
            self._insert(rows, overwrite=True)

    def _empty_partition(self, partition: Partition) -> None:
        self.spark.sql(
            f"TRUNCATE TABLE IDENTIFIER(:name) PARTITION ({self.layout.partition_by} = '{partition}')",
            args={"name": self.location},
        )

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        rows.select(self._load().columns).write.insertInto(self.location, overwrite)


def open_table(spark: SparkSession, target: str, layout: TableLayout) -> Table:
    """Open the table at `target`, a directory path or catalog table name, creating it if it does not exist."""
    table = (FolderTable if is_path(target) else CatalogTable)(spark, target, layout)
    table.create_if_missing()
    return table


def store(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the table `name` in the `output` directory with `rows`, and read it back."""
    location = f"{output.rstrip('/')}/{name}"
    rows.write.parquet(location, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def store_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Write several independent tables concurrently using `store`."""
    stored_dfs = run_concurrently(
        spark, *[partial(store, df, output, name) for name, df in tables.items()]
    )
    return dict(zip(tables, stored_dfs, strict=True))


def _new_attempt_options() -> dict[str, str]:
    """Return options that give a write its own staging directory, using a random job attempt ID.

    By default, all appends to a table share a staging directory and would commit files left by a killed job.
    """
    return {_JOB_ATTEMPT: str(secrets.randbits(31))}
