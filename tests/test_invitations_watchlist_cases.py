"""Hand-computed cases for payment-invitation legs, the watchlist review queue and the
case-review table, on small rows built here (every id, name and payload is made up for the
tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from walletlake.operators import identity, monitoring
from walletlake.operators import ledger as ledger_ops
from walletlake.sources.schemas import INPUT_SCHEMAS
from tests.test_cases import T, frame


def inputs(spark, name, rows):
    schema = INPUT_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_invitation_legs_and_postings(spark):
    invitations = inputs(spark, "payment_invitations", [
        # Claimed: hold into escrow, then released to the recipient.
        {"id": "i1", "sender_id": "u1", "recipient_id": "u2", "recipient_matcher": "+100", "status": "SETTLED",
         "note": " lunch ", "initial_transfer_id": 11, "initial_journal_id": 101, "completed_transfer_id": 12,
         "completed_journal_id": 102, "created_at": T(2024, 1, 1), "updated_at": T(2024, 1, 2)},
        # Never claimed: the resolve leg returns the money and is a reversal.
        {"id": "i2", "sender_id": "u1", "recipient_id": None, "recipient_matcher": None, "status": "EXPIRED",
         "initial_transfer_id": 21, "initial_journal_id": 201, "completed_transfer_id": 22,
         "completed_journal_id": 202, "created_at": T(2024, 1, 1), "updated_at": T(2024, 1, 9)},
        # Still pending: only the hold leg exists.
        {"id": "i3", "sender_id": "u3", "status": "PENDING", "recipient_matcher": "a@b",
         "initial_transfer_id": 31, "initial_journal_id": 301, "created_at": T(2024, 1, 1), "updated_at": T(2024, 1, 1)},
        # No hold transfer yet: no legs.
        {"id": "i4", "sender_id": "u3", "status": "PENDING", "created_at": T(2024, 1, 1), "updated_at": T(2024, 1, 1)},
    ])
    legs = {(r["hlo_id"], r["leg"]): r for r in ledger_ops.invitation_legs(invitations).collect()}
    assert set(legs) == {("i1", "HOLD"), ("i1", "RESOLVE"), ("i2", "HOLD"), ("i2", "RESOLVE"), ("i3", "HOLD")}
    assert legs[("i1", "RESOLVE")]["transfer_type"] == "PAYMENT_INVITATION_SETTLED"
    assert legs[("i1", "HOLD")]["description"] == "Payment invitation to +100 with lunch"
    assert not legs[("i1", "RESOLVE")]["is_original_transfer_reversed"]
    assert legs[("i2", "HOLD")]["is_original_transfer_reversed"] and not legs[("i2", "HOLD")]["is_transfer_reversal"]
    assert legs[("i2", "RESOLVE")]["is_transfer_reversal"]
    assert legs[("i2", "RESOLVE")]["transfer_type"] == "PAYMENT_INVITATION_REVERSAL"
    assert legs[("i2", "RESOLVE")]["description"] == "Attempted payment invitation to an unknown recipient"
    assert legs[("i3", "HOLD")]["description"] == "Attempted payment invitation to a@b"

    entries = frame(spark, "ledger_entries", [
        {"id": 1, "journal_id": 101, "user_id": "u1", "currency": "USD", "amount": Decimal("-5"), "timestamp": T(2024, 1, 1)},
        {"id": 2, "journal_id": 101, "user_id": "hse_escrow", "currency": "USD", "amount": Decimal("5"), "timestamp": T(2024, 1, 1)},
        {"id": 3, "journal_id": 102, "user_id": "u2", "currency": "USD", "amount": Decimal("5"), "timestamp": T(2024, 1, 2)},
        {"id": 4, "journal_id": 202, "user_id": "u1", "currency": "USD", "amount": Decimal("7"), "timestamp": T(2024, 1, 9)},
        {"id": 5, "journal_id": 202, "user_id": "u1", "currency": "USD", "amount": Decimal("1"), "timestamp": T(2024, 1, 9),
         "is_deleted": True},
    ])
    rows = ledger_ops.escrow_legs(invitations, entries).collect()
    by_leg = {}
    for r in rows:
        by_leg.setdefault((r["hlo_id"], r["leg"]), []).append(r["ledger_entry_id"])
    # House postings and deleted postings are not customer postings; legs without any keep one row.
    assert by_leg == {("i1", "HOLD"): [1], ("i1", "RESOLVE"): [3], ("i2", "HOLD"): [None], ("i2", "RESOLVE"): [4],
                      ("i3", "HOLD"): [None]}


def test_watchlist_queue_levels_counts_and_assignments(spark):
    matches = inputs(spark, "watchlist_matches", [
        {"id": "m1", "user_id": "u1", "status": "POTENTIAL_MATCH", "watchlist": "PEP", "match_type": "NAME"},
        {"id": "m2", "user_id": "u1", "status": "POTENTIAL_MATCH", "watchlist": "PEP", "match_type": "NAME"},
        {"id": "m3", "user_id": "u1", "status": "TRUE_MATCH_RECOMMEND_BLOCK", "watchlist": "SANCTIONS", "match_type": "DOB"},
        {"id": "m4", "user_id": "u2", "status": "NO_MATCH", "watchlist": "PEP", "match_type": "NAME"},
        {"id": "m5", "user_id": "u3", "status": "SOMETHING_NEW", "watchlist": "PEP", "match_type": "NAME"},
    ])
    users = frame(spark, "users", [{"id": "u1", "first_name": "Ada", "tier": "TIER_2"}, {"id": "u3", "tier": "TIER_1"}])
    links = frame(spark, "identity_links", [
        {"id": 1, "kind": "KYC_DOCUMENT", "user_id": "u1", "value": "A1", "detail": "PASSPORT|", "status": "ACCEPTED",
         "created_at": T(2024, 1, 1)},
        {"id": 2, "kind": "KYC_DOCUMENT", "user_id": "u1", "value": "A2", "detail": "NATIONAL_ID|", "status": "ACCEPTED",
         "created_at": T(2024, 2, 1)},
        # u2's only document was rejected: not in the queue.
        {"id": 3, "kind": "KYC_DOCUMENT", "user_id": "u2", "value": "B1", "detail": "PASSPORT|BLURRY", "status": "REJECTED"},
        {"id": 4, "kind": "KYC_DOCUMENT", "user_id": "u3", "value": "C1", "detail": "DRIVER_LICENSE|", "status": "ACCEPTED"},
    ])
    assignments = inputs(spark, "alert_assignments", [
        {"user_id": "u1", "type": "WATCHLIST", "admin_id": "a1", "assigned_at": T(2024, 3, 1), "analyst_level": "L1"},
        {"user_id": "u1", "type": "WATCHLIST", "admin_id": "a2", "assigned_at": T(2024, 3, 5), "analyst_level": "L2"},
        {"user_id": "u1", "type": "TRANSACTION", "admin_id": "a3", "assigned_at": T(2024, 3, 9)},
    ])
    out = {(r["user_id"], r["status"]): r for r in
           identity.watchlist_queue(matches, users, links, assignments).collect()}
    assert set(out) == {("u1", "POTENTIAL_MATCH"), ("u1", "TRUE_MATCH_RECOMMEND_BLOCK"), ("u3", "SOMETHING_NEW")}
    pm = out[("u1", "POTENTIAL_MATCH")]
    assert (pm["watchlist_alert_level"], pm["num_total_alerts"], pm["admin_id"]) == ("TIER_1", 3, "a2")
    assert pm["is_assigned_alert"] and pm["document_type"] == "NATIONAL_ID" and pm["first_name"] == "Ada"
    assert out[("u1", "TRUE_MATCH_RECOMMEND_BLOCK")]["watchlist_alert_level"] == "MLRO"
    u3 = out[("u3", "SOMETHING_NEW")]
    assert (u3["watchlist_alert_level"], u3["is_assigned_alert"], u3["admin_id"]) == ("OTHER", False, None)
    no_assign = identity.watchlist_queue(matches, users, links)
    assert no_assign.columns == identity.watchlist_queue(matches, users, links, assignments).columns
    assert {r["is_assigned_alert"] for r in no_assign.collect()} == {False}


def _payload(case_updated, reviews):
    return json.dumps({"case": {"created_at": "2024-01-01T00:00:00Z", "updated_at": case_updated, "reviews": reviews}})


def test_case_reviews_flatten_feedback(spark):
    r1 = {"token": "rv1", "status": "COMPLETED", "workflow": "L1", "created_at": "2024-01-02T10:00:00Z",
          "first_activity_at": "2024-01-02T10:05:00Z", "completed_at": "2024-01-02T11:00:00Z",
          "assignee": {"name": "Analyst One", "email": "one@example.com"},
          "decisions": [{"action_name": "close", "choice_id": "c1", "choice_name": "No issue",
                         "decision_made_at": "2024-01-02T10:30:00Z"},
                        {"action_name": "note", "choice_id": "c2", "choice_name": "Later",
                         "decision_made_at": "2024-01-02T10:40:00Z"}],
          "alerts": ["a1", "a2"]}
    r1_old = dict(r1, status="OPEN", decisions=[])
    r2 = {"token": "rv2", "status": "OPEN", "workflow": "L2", "created_at": "2024-01-03T00:00:00Z"}
    feedback = inputs(spark, "case_feedback", [
        {"case_token": "case1", "user_id": "u1", "feedback": _payload("2024-01-05T00:00:00Z", [r1, r2])},
        # An older export of the same case re-sends review rv1 in an earlier state.
        {"case_token": "case0", "user_id": "u1", "feedback": _payload("2024-01-02T12:00:00Z", [r1_old])},
        {"case_token": "case2", "user_id": "u2", "feedback": "not json"},
        {"case_token": "case3", "user_id": "u3", "feedback": None},
    ])
    out = {r["review_token"]: r for r in monitoring.case_reviews(feedback).collect()}
    assert set(out) == {"rv1", "rv2"}
    a = out["rv1"]
    assert (a["case_id"], a["status"], a["analyst_name"], a["first_choice"]) == ("case1", "COMPLETED", "Analyst One", "No issue")
    assert (a["n_decisions"], a["n_alerts"], a["minutes_to_decision"]) == (2, 2, 30.0)
    assert a["first_decision_at"] == dt.datetime(2024, 1, 2, 10, 30)
    b = out["rv2"]
    assert (b["n_decisions"], b["first_action"], b["minutes_to_decision"], b["analyst_name"]) == (0, None, None, None)
