"""Posting jobs that derive documents, ledger entries and balances from source documents."""
