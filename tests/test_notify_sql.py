"""Statements, events, messages and run counts checked against equivalent SQL over the sf0.01 tables."""

import json

import pytest

from fieldpay.plans import notify
from tests.sql_check import assert_same, run_sql

CASES = [
    ("eligible_employees", notify.eligible_employees, notify.ELIGIBLE_EMPLOYEES_SQL),
    ("staff_ref_conflicts", notify.staff_ref_conflicts, notify.STAFF_REF_CONFLICTS_SQL),
    ("daily_statements", notify.daily_statements, notify.DAILY_STATEMENTS_SQL),
    ("run_summary", notify.run_summary, notify.RUN_SUMMARY_SQL),
    ("render_messages", notify.render_messages, notify.RENDER_MESSAGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, sf_small, name, job, sql):
    assert assert_same(job(spark, sf_small), sf_small, sql) > 0


def test_notification_events(spark, sf_small):
    events = notify.notification_events(spark, sf_small, event_time="2025-11-01T09:00:00Z")
    assert assert_same(events.drop("event_time"), sf_small, notify.NOTIFICATION_EVENTS_SQL) > 0
    assert {r.event_time for r in events.select("event_time").distinct().collect()} == {"2025-11-01T09:00:00Z"}


def test_preview_is_first_three_in_recipient_order(spark, sf_small):
    got = [tuple(r) for r in notify.preview_events(spark, sf_small).collect()]
    _, want = run_sql(sf_small, notify.PREVIEW_EVENTS_SQL)
    assert got == [tuple(r) for r in want]


def test_outbox_payload_and_rerun(spark, sf_small, tmp_path):
    target = str(tmp_path / "outbox")
    rows = notify.write_outbox(spark, sf_small, event_time="2025-11-01T09:00:00Z", target=target).collect()
    again = notify.write_outbox(spark, sf_small, event_time="2025-11-01T09:00:00Z", target=target).collect()
    assert sorted(rows) == sorted(again) and len(rows) > 0
    events = {r.event_key: r for r in notify.notification_events(spark, sf_small).collect()}
    for row in rows:
        payload = json.loads(row.payload_json)
        event = events[row.event_key]
        custom = payload["eventData"]["daily_bonus_email"]["custom"]
        assert payload["userIds"] == list(event.user_ids)
        assert payload["providers"] == ["email-provider"]
        assert payload["applicationSource"] == "user-management"
        assert custom["BonusTotal"] == event.bonus_text
        assert custom["QtdServicos"] == event.quantity
        assert custom["PerdeuQuinzenaFalta"] == event.lost_period
        assert set(custom) == {"data_abertura", "filial", "modal", "motorista", "first_name", "QtdServicos",
                               "BonusTotal", "Passou90km", "ChegouAtrasado", "LogoutAntecipado",
                               "PerdeuQuinzenaFalta", "ValorPerdidoFalta", "ValorPerdidoAtrasos", "deeplink"}
