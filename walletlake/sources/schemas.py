"""Declared schemas of the raw wallet feeds.

Reading with a declared schema keeps jobs independent of file-level inference and makes a
changed upstream type fail loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 4)
RATE = DecimalType(18, 10)


def _s(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FEE = _s(
    ("user_role", StringType()), ("fee_type", StringType()), ("currency", StringType()),
    ("origin_amount", MONEY), ("flat_fee_amount", MONEY), ("debited_amount", MONEY),
)

QUOTE = _s(
    ("quote_id", LongType()), ("origin_amount_before_fees", MONEY),
    ("destination_amount_before_fees", MONEY), ("valid_until", TimestampType()),
    ("fees", ArrayType(FEE, True)),
)

SCHEMAS: dict[str, StructType] = {
    "assets": _s(("id", StringType()), ("type", StringType()),
                 ("minor_unit_exponent", IntegerType()), ("is_deleted", BooleanType())),
    "exchange_rates": _s(("id", LongType()), ("currency", StringType()), ("rate", RATE),
                         ("timestamp", TimestampType())),
    "daily_rates": _s(("rate_date", DateType()), ("currency", StringType()), ("rate", RATE),
                      ("rate_type", StringType()), ("published_at", TimestampType())),
    "users": _s(("id", StringType()), ("first_name", StringType()), ("last_name", StringType()),
                ("tag", StringType()), ("primary_currency", StringType()), ("tier", StringType()),
                ("birth_date", DateType()), ("created_at", TimestampType()),
                ("updated_at", TimestampType()), ("is_admin", BooleanType()),
                ("is_internal", BooleanType()), ("is_business", BooleanType()),
                ("is_deleted", BooleanType())),
    "journals": _s(("id", LongType()), ("type", StringType()), ("created_at", TimestampType())),
    "transfers": _s(("id", LongType()), ("journal_id", LongType()), ("status", StringType()),
                    ("origin_currency", StringType()), ("origin_amount", MONEY),
                    ("origin_rate_id", LongType()), ("destination_currency", StringType()),
                    ("destination_amount", MONEY), ("destination_rate_id", LongType()),
                    ("exchange_rate", RATE), ("exchange_rate_fee_percentage", RATE),
                    ("base_modification_percentage", RATE), ("flat_fee_amount", MONEY),
                    ("flat_fee_currency", StringType()), ("created_at", TimestampType()),
                    ("updated_at", TimestampType()), ("quote", QUOTE)),
    "ledger_entries": _s(("id", LongType()), ("journal_id", LongType()), ("user_id", StringType()),
                         ("currency", StringType()), ("amount", MONEY),
                         ("timestamp", TimestampType()), ("is_deleted", BooleanType())),
    "operations": _s(("id", StringType()), ("product", StringType()), ("user_id", StringType()),
                     ("counterparty_id", StringType()), ("journal_id", LongType()),
                     ("transfer_id", LongType()), ("reverse_transfer_id", LongType()),
                     ("status", StringType()), ("currency", StringType()), ("amount", MONEY),
                     ("side", StringType()), ("note", StringType()), ("provider", StringType()),
                     ("provider_reference", StringType()), ("details", StringType()),
                     ("created_at", TimestampType()), ("updated_at", TimestampType()),
                     ("is_deleted", BooleanType())),
    "card_transactions": _s(("id", StringType()), ("user_id", StringType()),
                            ("card_id", StringType()), ("timestamp", TimestampType()),
                            ("type", StringType()), ("entry_type", StringType()),
                            ("status", StringType()), ("currency", StringType()),
                            ("amount", MONEY), ("provider_transaction_id", StringType()),
                            ("provider_details", StringType())),
    "app_events": _s(("user_id", StringType()), ("amplitude_id", LongType()),
                     ("client_event_time", TimestampType()),
                     ("server_upload_time", TimestampType()), ("event_type", StringType()),
                     ("ip_address", StringType()), ("os_name", StringType()),
                     ("app_version", StringType()), ("event_properties", StringType())),
    "identity_links": _s(("id", LongType()), ("kind", StringType()), ("user_id", StringType()),
                         ("value", StringType()), ("other_user_id", StringType()),
                         ("detail", StringType()), ("score", DoubleType()),
                         ("status", StringType()), ("created_at", TimestampType()),
                         ("removed_at", TimestampType())),
    "external_records": _s(("external_id", StringType()), ("provider", StringType()),
                           ("type", StringType()), ("status", StringType()),
                           ("currency", StringType()), ("amount", MONEY), ("data", StringType()),
                           ("created_at", TimestampType())),
    "conversations": _s(("conv_id", LongType()), ("turn", LongType()), ("role", StringType()),
                        ("text", StringType())),
}

# What the invitation, watchlist and case-review operators take. The landed feeds hold it in other shapes
# (risk records of several kinds, say), which the jobs turn into these.
INPUT_SCHEMAS: dict[str, StructType] = {
    "payment_invitations": _s(("id", StringType()), ("sender_id", StringType()), ("recipient_id", StringType()),
                              ("recipient_matcher", StringType()), ("status", StringType()), ("note", StringType()),
                              ("initial_transfer_id", LongType()), ("initial_journal_id", LongType()),
                              ("completed_transfer_id", LongType()), ("completed_journal_id", LongType()),
                              ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "watchlist_matches": _s(("id", StringType()), ("user_id", StringType()), ("status", StringType()),
                            ("watchlist", StringType()), ("match_type", StringType()),
                            ("created_at", TimestampType())),
    "alert_assignments": _s(("user_id", StringType()), ("type", StringType()), ("admin_id", StringType()),
                            ("assigned_at", TimestampType()), ("analyst_email", StringType()),
                            ("analyst_level", StringType())),
    "case_feedback": _s(("case_token", StringType()), ("user_id", StringType()), ("feedback", StringType()), ("id", LongType()),
                        ("sent_at", TimestampType()), ("received_at", TimestampType())),
}
