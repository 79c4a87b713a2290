"""Small synthetic source tables covering edge cases that commonly break jobs.

Values are sampled from short lists to produce duplicate keys, tied timestamps, timestamps on window
boundaries, and inconsistent case and whitespace. The data is also skewed: one AE, lead, loan number
and extension each account for about a third of their table.
"""

import random
from datetime import date, datetime, timedelta

from tests.tables import write_tables

EMPLOYEE_CODES = [f"e{n:02}" for n in range(24)] + ["a27x", " e01", "é02", ""]
DIVISIONS = [
    "Refi Plus East",
    "Refi Plus East",
    "Refi Plus Cañada",
    "Refi Plus West",
    "Refi Plus Rookie",
    "Refi Plus AVP Group",
    "Retention Plus",
    "Purchase",
]
PROGRAMS = [
    "FHA 30 Yr CO",
    "Conv 15 Yr RT",
    "VA 30 Yr RT",
    "Conv 30 Yr Purchase",
    "Line 30yr co",
]
EVENT_NAMES = [
    "Web Lead",
    "Router Call",
    "Transfer Out",
    "Transfer In",
    "Credit Pull",
    "Pitch",
    "Appraisal Order",
    "Initial Scrub Cleared",
    "Follow Up",
    "Voicemail",
    "Won",
    "Lost",
    "",
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=10),
    timedelta(hours=9),
    timedelta(hours=9, milliseconds=600),
    timedelta(hours=9, minutes=15),
    timedelta(hours=9, minutes=15, microseconds=1),
    timedelta(hours=10),
    timedelta(hours=11, microseconds=1),
    timedelta(hours=23, minutes=55),
]
BOUNDARY_DATES = [
    date(2023, 7, 3),
    date(2023, 10, 2),
    date(2023, 11, 1),
    date(2023, 11, 26),
    date(2023, 12, 15),
    date(2023, 12, 26),
    date(2024, 1, 1),
    date(2024, 1, 15),
    date(2024, 1, 22),
    date(2024, 1, 22),
    date(2024, 1, 24),
    date(2024, 1, 24),
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, nulls=0.06):
        return None if self.random() < nulls else value

    def spelled(self, text):
        return self.choice([text, text, text.upper(), text.lower() + "  "])

    def text(self, choices, nulls=0.06):
        return self.maybe(self.spelled(self.choice(choices)), nulls)

    def hot(self, choices):
        return [choices[0]] if self.random() < 1 / 3 else choices

    def day(self):
        return self.choice(BOUNDARY_DATES) + timedelta(
            days=self.choice([-8, -1, -1, 0, 0, 0, 1, 2])
        )

    def moment(self, day=None):
        return datetime.combine(day or self.day(), datetime.min.time()) + self.choice(
            TIMES_OF_DAY
        )

    def loaded(self, day):
        return self.moment(
            day + timedelta(days=self.choice([-1, 0, 0, 0, 1, 2, 7, 20]))
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _make_numbered_values(prefix, count):
    return [f"{prefix}{n}" for n in range(count)] + [""]


def _random_assignment(rng):
    return {
        "waterfall_division": rng.text(DIVISIONS),
        "team_desc": rng.text(_make_numbered_values("Team ", 6)),
        "active_cd": rng.text(["Y", "Y", "Y", "Y", "Y", "N", "?"]),
    }


def _random_roster_row(rng):
    return {
        "employee_code": rng.text(EMPLOYEE_CODES),
        "user_id": rng.text(_make_numbered_values("k", 70)),
        "fst_nm": rng.text(["Ana", "Ñico"]),
        "lst_nm": rng.text(["Berg"]),
        "agent_name": rng.text(_make_numbered_values("Berg, ", 8)),
        "phone_extension": rng.text(_make_numbered_values("k", 70)),
        "manager_code": rng.text(EMPLOYEE_CODES + ["nobody"], nulls=0.4),
        **_random_assignment(rng),
    }


def _target(rng):
    return {
        "division": rng.text(DIVISIONS[:3] + DIVISIONS[4:]),
        "expectation": rng.text(
            ["Minimum", "Minimum", "Expectation", "Goal", "Goal", "Stretch"]
        ),
        "close_month": rng.maybe(rng.choice([0, 1, 2, 4, 9])),
        "ao_month": rng.maybe(rng.choice([-1, 2, 5, 13])),
        "ao_week": rng.maybe(rng.choice([0, 1, 2, 3, 7])),
    }


def _random_loan(rng):
    null_rate_by_milestone = {
        "application_dtm": 0.1,
        "pre_in_process_dtm": 0.1,
        "in_process_date": 0.2,
        "appr_ord_date": 0.3,
        "approved_date": 0.3,
        "funded_date": 0.55,
        "denied_date": 0.85,
        "withdrawn_dt": 0.7,
        "rescinded_dtm": 0.8,
    }
    return {
        "loan_num": rng.text(rng.hot(_make_numbered_values("0n", 300))),
        "ae_emp_id": rng.text(rng.hot(EMPLOYEE_CODES + ["gone"])),
        "uw_program_nm": rng.text(PROGRAMS),
        "lead_id": rng.maybe(rng.choice(rng.hot(range(260)))),
        "loan_amount": rng.maybe(rng.choice([0, 90_000, 400_000, 2_000_000_000])),
        "credit_score": rng.maybe(rng.choice([0, 520, 700, 810])),
        **{
            milestone: rng.maybe(rng.moment(), null_rate)
            for milestone, null_rate in null_rate_by_milestone.items()
        },
    }


def _random_event(rng, event_id):
    day = rng.day()
    return {
        "event_id": event_id,
        "employee_code": rng.text(rng.hot(EMPLOYEE_CODES + ["gone"])),
        "user_id": rng.text(rng.hot(_make_numbered_values("k", 70))),
        "event_name": rng.text(EVENT_NAMES),
        "marketing_channel": rng.text(["Web", "Web", " Web", "Radio", ""]),
        "activity_date": rng.maybe(day + timedelta(days=rng.choice([0, 0, 1]))),
        "event_dtm": rng.maybe(rng.moment(day)),
        "product_cat": rng.text(["Cash Out", "Purchase"], nulls=0.3),
        "va_fha": rng.text(["VA", "Conv"], nulls=0.3),
        "lead_id": rng.maybe(rng.choice(rng.hot(range(250)))),
        "loaded_at": rng.loaded(day),
        "remark": rng.maybe('Said "Maybe",\nthen left  ', nulls=0.9),
    }


def _random_snapshot(rng):
    day = rng.day()
    return {
        "agent_reporting": rng.text(rng.hot(_make_numbered_values("k", 45))),
        "midnight_start_date": rng.maybe(day),
        "outbound_count": rng.maybe(
            rng.choice([-1, 0, 3, 5, 5, 8, 9, 400, 2_000_000_000])
        ),
        "captured_at": rng.loaded(day),
    }


def _random_talk_time(rng):
    return {
        "reporting": rng.text(rng.hot(_make_numbered_values("k", 50))),
        "talk_date": rng.maybe(rng.day()),
        "total_talk_sec": rng.maybe(
            rng.choice([-180, 0, 179, 180, 5_000, 86_400, 86_401])
        ),
        "total_idle_sec": rng.maybe(rng.randrange(9_000)),
    }


def _random_phone_state(rng):
    start = rng.moment(date(2024, 1, rng.choice([25, 26]))) + timedelta(
        seconds=rng.randrange(3)
    )
    duration_sec = rng.choice(
        [-5, 0, 0.4, 0.7, 300, 900, 3_600, 3_600.5, 9_000, 100_000]
    )
    return {
        "reporting": rng.text(rng.hot(_make_numbered_values("k", 30)), nulls=0),
        "agent_state": rng.text(["Talk", "Talk", "Idle", "Wrap"]),
        "started_at": start,
        "ended_at": rng.maybe(start + timedelta(seconds=duration_sec)),
    }


def _random_loan_update(rng, update_id):
    return {
        "update_id": update_id,
        "change_kind": rng.text(["upsert", "upsert", "Delete", "amend"], nulls=0),
        "changed_at": rng.moment(date(2024, 1, 26)),
        **_random_loan(rng),
    }


def _random_roster_move(rng, move_id):
    return {
        "move_id": move_id,
        "employee_code": rng.text(rng.hot(EMPLOYEE_CODES), nulls=0),
        "effective_date": rng.day(),
        **_random_assignment(rng),
        "team_desc": rng.text(["Team 1"], nulls=0.3),
    }


def write_edge_case_tables(output_dir, seed: int) -> str:
    """Write all nine tables to ``output_dir`` and return its path."""
    rng = _RandomDataGenerator(seed)
    hot_key_ae = {
        "employee_code": EMPLOYEE_CODES[0],
        "user_id": "k0",
        "phone_extension": "k0",
        "waterfall_division": DIVISIONS[0],
        "team_desc": "Team 0",
        "active_cd": "Y",
    }
    return write_tables(
        output_dir,
        ae_roster=rng.with_copies(
            [hot_key_ae, *(_random_roster_row(rng) for _ in range(44))]
        ),
        division_targets=rng.with_copies([_target(rng) for _ in range(30)]),
        loans=rng.with_copies([_random_loan(rng) for _ in range(900)]),
        ae_events=rng.with_copies([_random_event(rng, n) for n in range(3_000)]),
        phone_snapshots=rng.with_copies([_random_snapshot(rng) for _ in range(1_500)]),
        talk_time=rng.with_copies([_random_talk_time(rng) for _ in range(1_200)]),
        loan_updates=rng.with_copies([_random_loan_update(rng, n) for n in range(250)]),
        phone_states=rng.with_copies([_random_phone_state(rng) for _ in range(200)]),
        roster_moves=[_random_roster_move(rng, n) for n in range(160)],
    )
