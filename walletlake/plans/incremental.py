"""Incremental refreshes: append unseen keys, select changed rows, and rebuild only the
journals of the ledger that changed since the stored table's high-water mark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.operators import ledger as ledger_ops
from walletlake.sources.sinks import append_new, changed_since

OPERATION_COLUMNS = ["id", "product", "user_id", "status", "amount", "updated_at", "is_deleted"]


def append_unseen_operations(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored operation rows unchanged, plus the earliest delta row of every id the stored
    table has never seen (first write wins)."""
    return append_new(stored.select(*OPERATION_COLUMNS), delta.select(*OPERATION_COLUMNS), ["id"], "updated_at")


def select_changed_transfers(source: DataFrame, stored: DataFrame | None, lookback: str = "12 HOURS") -> DataFrame:
    """Transfers updated at or after the stored table's latest ``updated_at`` minus the
    lookback that catches late updates; everything when nothing is stored."""
    return changed_since(source, stored, "updated_at", lookback).select("id", "updated_at")


def changed_journals(entries: DataFrame, operations: DataFrame, transfers: DataFrame,
                     since_mark: DataFrame) -> DataFrame:
    """Journals touched since the mark (a one-row, one-column frame): journals of
    operation versions updated since then (their own and their reversal's), journals of
    transfers updated since then (a late transfer update changes the rates and corridor
    of its postings) and journals of postings made since then."""
    mark = since_mark.scalar()
    changed_ops = operations.filter(F.col("updated_at") >= mark)
    own = changed_ops.select("journal_id")
    rev = changed_ops.filter(F.col("reverse_transfer_id").isNotNull()).select(F.col("reverse_transfer_id").alias("_t")) \
        .join(transfers.select(F.col("id").alias("_t"), "journal_id"), "_t").select("journal_id")
    moved = transfers.filter(F.col("updated_at") >= mark).select("journal_id")
    posts = entries.filter(F.col("timestamp") >= mark).select("journal_id")
    return own.unionByName(rev).unionByName(moved).unionByName(posts).filter(F.col("journal_id").isNotNull()).distinct()


def refresh_ledger(stored: DataFrame, entries: DataFrame, operations: DataFrame, transfers: DataFrame,
                   journals: DataFrame, valued: DataFrame, lookback: str = "12 HOURS", mark: DataFrame | None = None) -> DataFrame:
    """Rebuild only the journals changed since the stored ledger's high-water mark (its
    latest posting or operation update, minus ``lookback``; or the time in ``mark``, a frame of
    one row and column) and replace them as a whole.

    Journals are the unit of replacement because counterparties and claims are decided per
    journal. The result is meant to be written to a new path; rerunning after a stop simply
    recomputes the same journals from the same mark.
    """
    if mark is None:
        mark = stored.agg((F.greatest(F.max("ledger_timestamp"), F.max("hlo_updated_at"))
                           - F.expr(f"INTERVAL {lookback}")).alias("_mark"))
    touched = changed_journals(entries, operations, transfers, mark).select(F.col("journal_id").alias("_kj"))
    scoped = entries.join(touched, F.col("journal_id") == F.col("_kj"), "left_semi")
    rebuilt = ledger_ops.build_ledger(scoped, operations, transfers, journals, valued)
    return upsert_journals(stored, rebuilt, touched)


def upsert_journals(stored: DataFrame, rebuilt: DataFrame, touched: DataFrame) -> DataFrame:
    """Replace every stored row of a touched journal by the rebuilt rows."""
    kept = stored.join(touched, stored["journal_id"] == touched["_kj"], "left_anti")
    return kept.unionByName(rebuilt)


