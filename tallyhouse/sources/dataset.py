"""An ERP export as a set of named DataFrames."""

from __future__ import annotations

import copy
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from typing import ClassVar, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.copies import DuplicateKeyBitmap
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import without_copies
from tallyhouse.sources import files, records
from tallyhouse.sources.csv_tables import read_csv
from tallyhouse.sources.schemas import (
    PURCHASING_AND_TRANSFERS,
    SOURCE_TABLES,
    TYPED_TABLES,
    Entity,
    MissingEntityError,
)

MANIFEST_FILE = "manifest.json"


class ErpDataset:
    """The source tables of one ERP export, independent of how they are stored.

    Set ``deduplicated`` when no table contains duplicate rows, as in the persisted raw layer,
    to skip the deduplication shuffle.
    """

    # LAYOUT lists the tables in an export directory; ENTITIES is the subset that arrives with typed columns.
    LAYOUT: ClassVar[Mapping[str, Entity]] = SOURCE_TABLES
    ENTITIES: ClassVar[Mapping[str, Entity]] = TYPED_TABLES

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        deduplicated: bool = False,
    ) -> None:
        self.spark = spark
        self._tables = tables
        self._deduplicated = deduplicated
        self._repeats: dict[DataFrame, DuplicateKeyBitmap] | None = None
        self._locating = {
            name: threading.Lock() for name in (*SOURCE_TABLES, *self.ENTITIES)
        }

    @classmethod
    def from_parquet(cls, spark: SparkSession, export_dir: str) -> Self:
        """Load an export that has a ``<table>.parquet`` file or directory for each table."""

        def read_table(name: str, path: str) -> DataFrame:
            return spark.read.schema(cls.LAYOUT[name].ddl).parquet(path)

        return cls(
            spark,
            _LazyTableMapping(
                spark,
                {name: f"{export_dir}/{name}.parquet" for name in cls.LAYOUT},
                read_table,
            ),
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, export_dir: str, line_separator: str = "\n"
    ) -> Self:
        """Load an export that has a ``<table>.csv`` file or directory for each table, or a manifest of their paths.

        Each table is parsed once, on first access, and is then read from shared storage.
        """

        def read_table(name: str, path: str) -> DataFrame:
            return materialize_as_table(
                read_csv(spark, path, cls.LAYOUT[name], line_separator),
                compression="zstd",
            )

        paths = {name: f"{name}.csv" for name in cls.LAYOUT}
        if files.exists(spark, f"{export_dir}/{MANIFEST_FILE}"):
            manifest_entries = files.read_json(
                spark, f"{export_dir}/{MANIFEST_FILE}"
            ).get("tables", ())
            paths |= {
                entry["table_name"]: entry["path"]
                for entry in manifest_entries
                if "path" in entry
            }
        return cls(
            spark,
            _LazyTableMapping(
                spark,
                {name: f"{export_dir}/{paths[name]}" for name in cls.LAYOUT},
                read_table,
            ),
        )

    def has(self, name: str) -> bool:
        """Return whether the dataset contains the table."""
        return name in self._tables

    def require(self, names: Iterable[str]) -> None:
        """Raise ``MissingEntityError`` if any of the given tables is missing."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingEntityError(missing)

    def table(self, name: str) -> DataFrame:
        """Return a raw source table, including duplicates."""
        return self._tables[name]

    def entity(self, name: str) -> DataFrame:
        """Return the raw table for one of ``ENTITIES``."""
        return self.table(name)

    def entity_rows(self, name: str, *columns: str) -> DataFrame:
        """Return an entity's deduplicated rows, projected to its key and ``columns`` if any are given."""
        schema = self.ENTITIES[name]
        df = (
            self.entity(name).selectExpr(schema.key, *columns)
            if columns
            else self.entity(name)
        )
        return (
            self._once(name, self.entity(name), df)
            if schema.resent and not self._deduplicated
            else df
        )

    def rows(self, name: str, *columns: str) -> DataFrame:
        """Return a table's deduplicated rows, projected to its key and ``columns`` if any are given.

        Use this before any join. A large group of duplicates compresses so well that Spark would not
        detect its partition as skewed.
        """
        df = (
            self.table(name).selectExpr(SOURCE_TABLES[name].key, *columns)
            if columns
            else self.table(name)
        )
        return self._once(name, self.table(name), df) if self._may_repeat(name) else df

    def rows_by_key(self, name: str) -> DataFrame:
        """Deduplicate a table by primary key only, so that a join on that key can reuse the shuffle."""
        source_df = self.table(name)
        key_columns = [SOURCE_TABLES[name].key]
        if not self._may_repeat(name):
            return source_df
        return self._once(
            name, source_df, source_df, lambda df: df.dropDuplicates(key_columns)
        )

    def locating_copies(self) -> Self:
        """Return a copy that caches duplicate keys, for jobs that read full rows or read a table repeatedly.

        Each table's duplicate keys are computed once, on first access to its rows, and only rows with those
        keys are shuffled for deduplication. The tables must not change while the result is in use.
        """
        dataset = copy.copy(self)
        dataset._repeats = {} if self._repeats is None else self._repeats
        return dataset

    def with_copies(self) -> Self:
        """Return a copy that skips deduplication, avoiding a shuffle when duplicates cannot affect the result."""
        dataset = copy.copy(self)
        dataset._deduplicated = True
        return dataset

    def master(self, entity: str) -> DataFrame:
        """Return the master records for ``salesperson``, ``warehouse`` or ``product_category``."""
        return self.table("master_record").where(f"entity = '{entity}'")

    def holds_typed(self, entity: str) -> bool:
        """Return whether an entity normally delivered as CSV records has its own typed table in this dataset."""
        return entity in PURCHASING_AND_TRANSFERS and entity in self._tables

    def loaded(self, entity: str) -> DataFrame:
        """Return the latest typed rows of an entity normally delivered as CSV records."""
        if self.holds_typed(entity):
            return self.table(entity)
        return records.load_entity(self.table("export_record"), entity)

    def loaded_together(self, entities: Collection[str]) -> dict[str, DataFrame]:
        """Return the latest typed rows of several entities, parsed in one pass and materialized for reuse."""
        if any(map(self.holds_typed, entities)):
            return {name: self.loaded(name) for name in entities}
        parsed_df = records.parse_records(self.table("export_record"), entities)
        latest_df = materialize_as_table(
            records.get_latest_records(parsed_df), partition_by=["entity"]
        )
        return {name: records.extract_typed_rows(latest_df, name) for name in entities}

    def _may_repeat(self, name: str) -> bool:
        return SOURCE_TABLES[name].resent and not self._deduplicated

    def _once(
        self,
        name: str,
        source_df: DataFrame,
        df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame] = without_copies,
    ) -> DataFrame:
        """Deduplicate ``df``, a projection of ``source_df`` that includes its primary key."""
        if self._repeats is None:
            return deduplicate(df)
        with self._locating[name]:
            if source_df not in self._repeats:
                self._repeats[source_df] = DuplicateKeyBitmap.of(
                    source_df, SOURCE_TABLES[name].key
                )
        return self._repeats[source_df].thin_out(df, deduplicate)


class _LazyTableMapping(Mapping[str, DataFrame]):
    """Loads each table on first access, so a query requires only the tables that it reads."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        reader: Callable[[str, str], DataFrame],
    ) -> None:
        self._spark = spark
        self._paths = paths
        self._read = reader
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: threading.Lock() for name in paths}

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening[name]:
            if name not in self._opened:
                try:
                    self._opened[name] = self._read(name, self._paths[name])
                except AnalysisException as error:
                    if error.getCondition() == "PATH_NOT_FOUND":
                        raise MissingEntityError([name]) from error
                    raise
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._paths and files.exists(self._spark, self._paths[name])

    def __iter__(self) -> Iterator[str]:
        return (name for name in self._paths if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)
