"""A temporary warehouse for workloads that read an export's facts repeatedly."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.execution import run_concurrently
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.dimensions import build_dimensions
from tallyhouse.warehouse.facts import ORDERS, SALES, SNAPSHOT, Fact

REPORTING_FACTS = (SALES, ORDERS, SNAPSHOT)


def working_copy(
    erp: ErpDataset, facts: Iterable[Fact] = REPORTING_FACTS
) -> Mapping[str, DataFrame]:
    """Materialize ``facts`` in scratch storage without fact keys and return them with the four keyed dimensions."""
    dimensions = build_dimensions(erp)
    draft = TableStore.scratch(erp.spark, "working-copy").draft()

    def write_fact(fact: Fact) -> None:
        draft.replace(fact.table, fact.unnumbered(erp, dimensions))

    run_concurrently(
        erp.spark, {fact.table: partial(write_fact, fact) for fact in facts}
    )
    return {**dimensions, **draft}
