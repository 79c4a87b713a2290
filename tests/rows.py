"""Factories for synthetic source rows, with defaults so tests set only the relevant fields."""

from itertools import count

EAST = "refi plus east"

_event_ids = count()


def make_ae(code="e1", **values):
    return {
        "employee_code": code,
        "user_id": f"u{code}",
        "fst_nm": "Ana",
        "lst_nm": "Berg",
        "agent_name": f"Agent {code}",
        "waterfall_division": "Refi Plus East",
        "team_desc": "Team 1",
        "active_cd": "Y",
        "phone_extension": f"x{code}",
        **values,
    }


def target(level, target_value):
    targets = dict.fromkeys(["close_month", "ao_month", "ao_week"], target_value)
    return {"division": "Refi Plus East", "expectation": level, **targets}


def make_loan(**values):
    return {
        "loan_num": "01",
        "ae_emp_id": "e1",
        "uw_program_nm": "Conv 30 Yr CO",
        **values,
    }


def update(update_id, changed_at, kind="upsert", **values):
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "change_kind": kind,
        **make_loan(**values),
    }


def make_event(name, at="2024-01-23 10:00", **values):
    return {
        "event_id": next(_event_ids),
        "employee_code": "e1",
        "user_id": "ue1",
        "event_name": name,
        "marketing_channel": "Web",
        "activity_date": at[:10],
        "event_dtm": at,
        "lead_id": 1,
        "loaded_at": at,
        **values,
    }


def make_snapshot(call_count, at="2024-01-23 10:00", **values):
    return {
        "agent_reporting": "xe1",
        "midnight_start_date": at[:10],
        "outbound_count": call_count,
        "captured_at": at,
        **values,
    }


def span(started_at, ended_at):
    return {
        "reporting": "xe1",
        "agent_state": "Talk",
        "started_at": started_at,
        "ended_at": ended_at,
    }


def move(move_id, effective_date, division="Refi Plus East", **values):
    return {
        "move_id": move_id,
        "employee_code": "e1",
        "effective_date": effective_date,
        "waterfall_division": division,
        "active_cd": "Y",
        **values,
    }


def talk(seconds, day="2024-01-23", **values):
    return {"reporting": "xe1", "talk_date": day, "total_talk_sec": seconds, **values}


def funded(loan_number, day, **values):
    return make_loan(loan_num=loan_number, funded_date=day, **values)
