"""Schemas of the nine source tables."""

_LOAN_SCHEMA = {
    "loan_num": "string",
    "ae_emp_id": "string",
    "uw_program_nm": "string",
    "application_dtm": "timestamp_ntz",
    "pre_in_process_dtm": "timestamp_ntz",
    "in_process_date": "timestamp_ntz",
    "appr_ord_date": "timestamp_ntz",
    "approved_date": "timestamp_ntz",
    "funded_date": "timestamp_ntz",
    "denied_date": "timestamp_ntz",
    "withdrawn_dt": "timestamp_ntz",
    "rescinded_dtm": "timestamp_ntz",
    "lead_id": "bigint",
    "loan_amount": "int",
    "credit_score": "int",
}

SCHEMAS = {
    "ae_roster": {
        "employee_code": "string",
        "user_id": "string",
        "fst_nm": "string",
        "lst_nm": "string",
        "agent_name": "string",
        "waterfall_division": "string",
        "team_desc": "string",
        "active_cd": "string",
        "phone_extension": "string",
        "manager_code": "string",
    },
    "division_targets": {
        "division": "string",
        "expectation": "string",
        "close_month": "int",
        "ao_month": "int",
        "ao_week": "int",
    },
    "loans": _LOAN_SCHEMA,
    "ae_events": {
        "event_id": "bigint",
        "employee_code": "string",
        "user_id": "string",
        "event_name": "string",
        "marketing_channel": "string",
        "activity_date": "date",
        "event_dtm": "timestamp_ntz",
        "product_cat": "string",
        "va_fha": "string",
        "lead_id": "bigint",
        "loaded_at": "timestamp_ntz",
        "remark": "string",
    },
    "phone_snapshots": {
        "agent_reporting": "string",
        "midnight_start_date": "date",
        "outbound_count": "int",
        "captured_at": "timestamp_ntz",
    },
    "talk_time": {
        "reporting": "string",
        "talk_date": "date",
        "total_talk_sec": "int",
        "total_idle_sec": "int",
    },
    "loan_updates": {
        "update_id": "bigint",
        "change_kind": "string",
        "changed_at": "timestamp_ntz",
        **_LOAN_SCHEMA,
    },
    "phone_states": {
        "reporting": "string",
        "agent_state": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
    },
    "roster_moves": {
        "move_id": "bigint",
        "employee_code": "string",
        "effective_date": "date",
        "waterfall_division": "string",
        "team_desc": "string",
        "active_cd": "string",
    },
}

# Source systems name the same keys differently. Map each to the canonical name that jobs use.
CANONICAL_COLUMN_NAMES = {
    "ae_emp_id": "employee_code",
    "waterfall_division": "division",
    "phone_extension": "extension",
    "agent_reporting": "extension",
    "reporting": "extension",
    "midnight_start_date": "call_date",
    "talk_date": "call_date",
}


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
