"""Stream ERP rows into a stored table with exactly-once semantics across restarts.

The streaming query only deduplicates. Each micro-batch of new rows is then processed as a batch
query, so adaptive query execution (AQE) can split whichever keys are skewed in that batch. The
result is committed together with the batch ID.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.execution import pin
from tallyhouse.operators.relational import (
    constant_rows,
    with_columns,
    lookup_join,
    summarize,
    union_all,
    filter_to_key_range,
)
from tallyhouse.session import apply_defaults
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.schemas import SOURCE_TABLES
from tallyhouse.sources.store import DraftVersion, TableStore

PENDING = "waiting"

# The ERP can post or resend rows arbitrarily late, so state never expires. RocksDB keeps it on
# disk instead of the heap, and changelog checkpointing uploads only what changed.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamContext:
    """Source and sink settings for one stream. The ERP writes new files to ``<folder>/<table>.parquet``.

    ``target`` holds the stream's output and checkpoint. ``batch_size`` limits the bytes read from
    each source per micro-batch, so a backlog is spread over several batches.
    """

    spark: SparkSession
    folder: str
    target: str
    batch_size: int = 8 * 1024**3

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.target)

    def arriving(self, table_name: str) -> DataFrame:
        """Read a source table as a stream, including duplicates."""
        reader = self.spark.readStream.schema(SOURCE_TABLES[table_name].ddl).option(
            "maxBytesPerTrigger", self.batch_size
        )
        # The glob lets the path be a single file or a directory. The large maxFileAge avoids skipping old files.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.folder}/{{{table_name}}}.parquet"
        )

    def stream(self, table_name: str, *columns: str, where: str = "true") -> DataFrame:
        """Return a deduplicated stream of the key and ``columns`` for rows that satisfy ``where``."""
        table_spec = SOURCE_TABLES[table_name]
        df = self.arriving(table_name).where(where).selectExpr(table_spec.key, *columns)
        if not table_spec.resent:
            return df
        # Unlike streaming dropDuplicates, an aggregation combines duplicates map-side before the shuffle.
        # current_timestamp() is the batch timestamp, which stays the same on replay.
        flagged_df = summarize(
            with_columns(df, _batch="current_timestamp()"),
            df.columns,
            _new="min(_batch) = max(_batch)",
        )
        return flagged_df.where("_new").drop("_new")

    def delivered(self, table_name: str) -> DataFrame:
        """Read all rows received so far for a source table as a batch DataFrame."""
        return ErpDataset.from_parquet(self.spark, self.folder).table(table_name)

    def take_over(self, batch_df: DataFrame, draft: DraftVersion) -> DataFrame:
        """Write a batch and read it back in the caller's session, because the stream's session disables AQE."""
        path = f"{draft.folder}/batch-{uuid.uuid4().hex[:8]}"
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)


@dataclass(frozen=True)
class LookupJoin:
    """A join from streaming rows to a lookup ``table`` on ``key``; rows with a null key pass through.

    ``describe`` reduces the lookup table to one row per key. Unmatched rows are persisted as pending
    and retried in the batch in which their lookup key arrives.
    """

    table: str
    key: str
    describe: Callable[[DataFrame], DataFrame]

    def announced(self, context: StreamContext, df: DataFrame) -> DataFrame:
        """Union the stream ``df`` with the keys arriving in the lookup table's stream."""
        return union_all(
            [df, context.arriving(self.table).selectExpr(f"{self.key} AS _announced")]
        )

    def match(
        self, context: StreamContext, batch_df: DataFrame, draft: DraftVersion
    ) -> DataFrame:
        """Return rows that now have a match or have a null key, and store the rest as pending in ``draft``."""
        batch_df = context.take_over(batch_df, draft)
        join_keys = [self.key]
        candidates_df = batch_df.where("_announced IS NULL").drop("_announced")
        pending_dfs = []
        if PENDING in draft:
            new_keys_df = batch_df.selectExpr(f"_announced AS {self.key}").distinct()
            candidates_df = pin(
                candidates_df.unionByName(
                    lookup_join(draft[PENDING], new_keys_df, join_keys, "left_semi")
                )
            )
            pending_dfs = [
                lookup_join(draft[PENDING], new_keys_df, join_keys, "left_anti")
            ]
        pruned_df = filter_to_key_range(
            context.delivered(self.table), candidates_df, self.key
        )
        lookup_df = self.describe(
            lookup_join(
                pruned_df,
                candidates_df.select(join_keys).distinct(),
                join_keys,
                "left_semi",
            )
        )
        joined_df = pin(
            lookup_join(
                candidates_df, with_columns(lookup_df, _found="true"), join_keys, "left"
            )
        )
        is_resolved = f"(_found IS NOT NULL OR {self.key} IS NULL)"
        draft.replace(
            PENDING,
            union_all(
                [
                    joined_df.where(f"NOT {is_resolved}").select(candidates_df.columns),
                    *pending_dfs,
                ]
            ),
        )
        return joined_df.where(is_resolved).drop("_found")


@dataclass(frozen=True)
class LiveTable:
    """Definition of a table that is maintained incrementally from a stream.

    ``columns`` are selected from the ``arrivals`` stream after the optional ``partner`` lookup join.
    Without a ``key``, rows are appended. With one, each expression in ``totals`` aggregates the column
    of the same name, first within the batch and then with the stored totals, and ``derived`` columns
    are computed from the result. Rows that fail the ``keep`` predicate are removed from the table, but
    their totals are retained in a separate table. The first key column must not be null.
    """

    name: str
    arrivals: Callable[[StreamContext], DataFrame]
    columns: tuple[str, ...]
    partner: LookupJoin | None = None
    key: tuple[str, ...] = ()
    totals: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    keep: str | None = None

    def start(self, context: StreamContext, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream. It stops once caught up, unless ``every`` sets a trigger interval."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        df = (
            self.partner.announced(context, self.arrivals(context))
            if self.partner
            else self.arrivals(context)
        )
        writer = (
            df.writeStream.trigger(**trigger)
            .outputMode("update")
            .foreachBatch(partial(self._store, context))
        )
        with _state_store_defaults(context.spark):
            return writer.start(checkpointLocation=f"{context.target}/checkpoint")

    def read(self, context: StreamContext) -> DataFrame:
        """Read the stored table as of the last committed batch."""
        if self.name in (version := context.store.current()):
            return (
                self._table(context).read(version) if self.key else version[self.name]
            )
        df = self.arrivals(context)
        if self.partner:
            df = df.join(
                self.partner.describe(context.delivered(self.partner.table)),
                [self.partner.key],
            )
        df = df.selectExpr(*self.columns)
        schema_df = (
            with_columns(summarize(df, self.key, **self.totals), **self.derived)
            if self.key
            else df
        )
        return constant_rows(
            context.spark, [], ", ".join(map(" ".join, schema_df.dtypes))
        )

    def catch_up(self, context: StreamContext) -> DataFrame:
        """Process all data that has arrived since the last run and return the stored table."""
        self.start(context).awaitTermination()
        return self.read(context)

    def _store(
        self, context: StreamContext, batch_df: DataFrame, batch_id: int
    ) -> None:
        draft = context.store.draft()
        if draft.notes.get("batch_id") == batch_id:
            # A committed batch that is replayed after a restart must still run to rebuild the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        df = (
            self.partner.match(context, batch_df, draft) if self.partner else batch_df
        ).selectExpr(*self.columns)
        if self.key:
            self._add_to_totals(context, summarize(df, self.key, **self.totals), draft)
        else:
            draft.append(self.name, df)
        draft.publish(batch_id=batch_id)

    def _add_to_totals(
        self, context: StreamContext, updates_df: DataFrame, draft: DraftVersion
    ) -> None:
        table = self._table(context)
        totals_table = (
            KeyedTable(context.store, f"{self.name}_totals", self.key)
            if self.keep
            else table
        )
        if totals_table.name in draft:
            updates_df = context.take_over(updates_df, draft)
            stored_df = filter_to_key_range(
                totals_table.read(draft), updates_df, self.key[0]
            )
            previous_df = stored_df.join(
                updates_df,
                [stored_df[name].eqNullSafe(updates_df[name]) for name in self.key],
                "left_semi",
            )
            updates_df = summarize(
                union_all([updates_df, previous_df]), self.key, **self.totals
            )
        if self.keep:
            updates_df = pin(updates_df)
            totals_table.stage(draft, updates_df)
        table.stage(draft, with_columns(updates_df, **self.derived))

    def _table(self, context: StreamContext) -> KeyedTable:
        return KeyedTable(context.store, self.name, self.key, self.keep or "true")


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options while a starting stream clones the session."""
    with _settings_lock:
        applied_settings = apply_defaults(spark, _STATE_STORE_SETTINGS)
        try:
            yield
        finally:
            for name in applied_settings:
                spark.conf.unset(name)
