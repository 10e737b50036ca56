"""Case feedback and alert hand-over on small deliveries. All users, tokens and payloads are made up for
the tests, and some payloads are cut off on purpose."""

from __future__ import annotations

import json

from walletlake.operators import cases
from walletlake.plans.published import published_table
from walletlake.sources.schemas import INPUT_SCHEMAS
from tests.test_cases import T


def review(token, status, decisions, alerts):
    return {"token": token, "status": status, "decisions": [{"choice_name": c, "decision_made_at": at} for c, at in decisions],
            "alerts": [{"id": i, "rule": r, "triggered_at": at} for i, r, at in alerts]}


def deliveries(spark, rows):
    fields = [f.name for f in INPUT_SCHEMAS["case_feedback"].fields]
    made = [{"id": i, "user_id": user, "sent_at": at, "feedback": text if isinstance(text, str) or text is None else json.dumps({"case": {"reviews": text}})} for i, user, at, text in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in made], INPUT_SCHEMAS["case_feedback"])


A1 = ("a1", "FAN_IN", "2024-01-01T00:00:00Z")
A2 = ("a2", "FAN_IN", "2024-01-01T12:00:00Z")


def test_outcomes_take_each_review_as_last_sent(spark):
    feedback = deliveries(spark, [
        (9, "u1", T(2024, 1, 2), [review("r1", "open", [], [A1, A2])]),
        (3, "u1", T(2024, 1, 5), [review("r1", "completed", [("no_action", "2024-01-01T10:00:00Z"), ("file_report", "2024-01-03T00:00:00Z")], [A1, A2])]),
        (4, "u1", T(2024, 1, 5), [review("r2", "open", [("file_report", "2024-01-01T01:00:00Z")], [A1, ("a3", "fan_in", "2024-01-01T00:00:00Z")])]),
        (5, "u2", T(2024, 1, 6), [review("r3", "completed", [], [("a4", "PASS", None)]), review("r4", "completed", [], None or [])]),
        (6, "u2", T(2024, 1, 7), '{"case": {"reviews": [{"token": "r3", "status": "op'), (7, "u3", T(2024, 1, 7), None), (8, "u3", T(2024, 1, 7), "no JSON"),
        (10, "u3", T(2024, 1, 7), "{}")])
    got = {r["rule"]: tuple(r)[1:] for r in cases.alert_rule_outcomes(feedback).collect()}
    # a1 waited 10 hours, a2 was decided 2 hours before it was triggered.
    assert got == {"FAN_IN": (2, 2, 2, 1.0, 4.0), "fan_in": (1, 0, 0, None, None), "PASS": (1, 1, 0, 0.0, None)}
    assert {(r["id"], r["reason"]) for r in cases.unreadable_feedback(feedback).collect()} == {(6, "cut off"), (7, "empty"), (8, "not JSON")}
    assert [r[0] for r in cases.reported_users(feedback).collect()] == ["u1"]


def test_limits_catch_or_miss_reported_users(spark):
    report = lambda token: [review(token, "completed", [("file_report", "2024-01-01T10:00:00Z")], [A1])]
    feedback = deliveries(spark, [(1, "u1", T(2024, 1, 2), report("r1")), (2, "quiet", T(2024, 1, 2), report("r2"))])
    weekly = spark.createDataFrame([("u1", 300.0), ("u1", 10.0), ("u2", 250.0), ("u3", 5000.0), ("u3", None)], "user_id string, total_usd double")
    got = [tuple(r) for r in cases.alert_limit_trial(weekly, feedback).collect()]
    assert got == [(250, 2, 1, 1), (500, 1, 0, 2), (1000, 1, 0, 2), (2000, 1, 0, 2), (4000, 1, 0, 2)]


def test_only_unknown_alerts_are_new(spark):
    alerts = spark.createDataFrame([
        ("FAN_IN", "u1", T(2024, 1, 1), ["t1"]), ("FAN_IN", "u1", T(2024, 1, 2), ["t2"]), ("FAN_IN", "u1", T(2024, 1, 2), ["t3", "t2"]),
        ("CARD_BALANCE_BREACH", "u1", T(2024, 1, 2), ["c"]), ("FAN_IN", "u2", T(2023, 1, 1), None)], "rule string, user_id string, triggered_at timestamp, txn_ids array<string>")
    feedback = deliveries(spark, [(1, "u1", T(2024, 1, 9), [review("r", "open", [], [A1, ("b", "CARD_BALANCE", "2024-01-02T00:00:00Z")])])])
    new = cases.new_alerts(alerts, feedback)
    assert {tuple(map(str, r[1:])) for r in new.collect()} == {("FAN_IN", "u1", "2024-01-02 00:00:00", "['t2', 't3']"), ("FAN_IN", "u2", "2023-01-01 00:00:00", "[]")}
    assert cases.new_alerts(alerts, feedback, new).count() == 0
    again = cases.new_alerts(alerts.repartition(7), feedback).collect()
    assert {r["alert_id"] for r in again} == {r["alert_id"] for r in new.collect()}


def test_a_second_run_files_nothing_and_a_later_one_only_what_is_new(spark, data_root, tmp_path, monkeypatch):
    from walletlake.plans import cases as jobs
    rows = [("FAN_IN", f"u{i}", T(2024, 1, 1 + i), [f"t{i}"]) for i in range(5)]
    found = lambda n: spark.createDataFrame(rows[:n], "rule string, user_id string, triggered_at timestamp, txn_ids array<string>")
    deliveries(spark, [(1, "u0", T(2024, 1, 9), [review("r", "open", [], [("x", "FAN_IN", "2024-02-01T00:00:00Z")])])]).write.parquet(str(tmp_path / "case_feedback.parquet"))
    filed = []
    for n in (3, 3, 5):
        monkeypatch.setattr(jobs, "every_alert", lambda *_: found(n))
        filed.append(sorted(r["user_id"] for r in jobs.file_new_alerts(spark, str(tmp_path)).collect()))
    assert filed == [["u1", "u2"], [], ["u3", "u4"]]
    assert published_table(spark, str(tmp_path), "filed_alerts").read().count() == 4
