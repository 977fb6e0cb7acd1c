"""Rebuild the inventory ledger from source documents when the ERP's own ledger is unreliable."""

from __future__ import annotations

from tallyhouse.operators.relational import summarize
from tallyhouse.plans.outcome import Publication, publish_checked
from tallyhouse.posting.balances import build_closing_snapshot
from tallyhouse.posting.ledger import journal_from_the_start, write_new_books
from tallyhouse.quality.stock import (
    check_ledger_balance,
    check_transfer_pairs,
    check_value_links,
)
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.store import TableStore

_CHECKS = {
    "value_links": check_value_links,
    "transfer_pairs": check_transfer_pairs,
    "ledger_balance": check_ledger_balance,
}


def rebuild_inventory_ledger(erp: ErpDataset, store: TableStore) -> Publication:
    """Rebuild the ledger, its value entries and the closing snapshot, then reconcile and publish them together.

    Only opening stock is taken from the ERP's ledger; everything else is posted from source documents.
    Entries and entry numbers are deterministic, so the rebuild is idempotent.
    """
    draft = store.draft()
    write_new_books(draft, journal_from_the_start(erp))
    sources = {
        name: erp.table(name)
        for name in ("master_record", "erp_product", "sales_order_line")
    }
    draft.replace(
        "inventory_balance",
        build_closing_snapshot(
            ErpDataset(erp.spark, {**sources, **draft}, deduplicated=True)
        ),
    )
    rebuilt = ErpDataset(erp.spark, draft, deduplicated=True)
    aggregations = {"failures": "count(*)", "passed": "count(*) = 0"}
    checks = (
        summarize(check_fn(rebuilt), check_name=repr(name), **aggregations)
        for name, check_fn in _CHECKS.items()
    )
    return publish_checked(draft, *checks)
