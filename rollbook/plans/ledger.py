"""Read the ledger, which may contain duplicate deliveries of a transaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from rollbook.sources.tables import Tables


def read_distinct_transactions(
    tables: Tables, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return deduplicated transactions with ``txn_id`` and the given columns.

    Redelivered transactions are exact duplicates, so a plain hash aggregation removes them and
    only the requested columns are shuffled.
    """
    return tables.read("account_txns", where).select("txn_id", *columns).distinct()
