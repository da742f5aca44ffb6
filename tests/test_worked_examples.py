"""Test reports against hand-computed results on small inputs with nulls, ties and duplicates."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from seatledger import schemas
from seatledger.registry import REPORTS
from tests.building import (
    EXPORT_SCHEMA,
    FORECAST_SCHEMA,
    GRID_SCHEMA,
    HEADER,
    PROFILES_SCHEMA,
    make_arrow_table,
    assert_rows,
)

NOW, BEFORE, NEXT = "26-27", "25-26", "27-28"
SCHEMAS = {
    "budget": schemas.BUDGET,
    "forecast": FORECAST_SCHEMA,
    "intent": schemas.INTENT,
    "registrations": schemas.REGISTRATIONS,
    "roster": schemas.ROSTER,
    "school_dim": schemas.SCHOOL_DIM,
    "sheet_files": schemas.SHEET_FILES,
    "sheet_rows": GRID_SCHEMA,
    "student_profiles": PROFILES_SCHEMA,
    "wide_export": EXPORT_SCHEMA,
}
# Program 4 is a second charter that shares its full name and destination with program 2.
SCHOOLS = [
    (1, "A", "Alder School", "Alder", None, 501, "Woods"),
    (2, "B", "Birch School", "Birch", "To Birch", 502, "Woods"),
    (3, "C", "Cedar School", "Cedar", "To Cedar", None, "Woods"),
    (4, "D", "Birch School", "Dogwood", "To Birch", 502, "Woods"),
]


def day(number):
    return date(2026, 10, number)


def at(number, hour=0):
    return datetime(2026, 10, number, hour)


def make_enrollment(
    student_id, school, grade, year=NOW, entry=None, exit_date=None, recorded=None
):
    return student_id, school, grade, year, None, entry, exit_date, recorded


def seats(school, grade, count, year=NOW):
    return grade, count, school, {"A": 1, "B": 2}.get(school), year


def make_response(
    number, student_id, answer, grade="1st Grade", to=None, program=1, when=None
):
    return number, student_id, None, grade, answer, to, program, None, when


def make_registration(number, student_id, school, grade="2", code=None, when=None):
    return number, student_id, "Ari", "Vale", school, grade, code, when


def make_application(number, student_id=None, program=1, grade=2, **fields):
    ids = {"application_id": number, "student_id": student_id}
    return ids | {"program_id": program, "grade_level": grade} | fields


def applicant(number, student_id, first_name, last_name="Vale", born=day(1), **fields):
    return make_application(
        number, student_id, fname=first_name, lname=last_name, birth_date=born, **fields
    )


def tab(name, *rows):
    return [(name, index, *cells) for index, cells in enumerate(rows)]


def make_sheet_export(number, name, when, *lines):
    return number, name, at(when), "\n".join(lines).replace("HEADER", ",".join(HEADER))


def capacity_input_check():
    roster = [
        make_enrollment(1, "A", 1),
        make_enrollment(2, "a", 13),
        make_enrollment(3, "A", None, None),
    ]
    budget = [seats(None, 1.5, 5), seats(None, 1.0, None), seats("A", None, None)]
    return {
        "roster": roster + [make_enrollment(4, None, None)] * 2,
        "budget": [*budget, seats("A", 2.0, 5), seats("A", 2.0, 5, None)],
    }, [
        ("roster_null_year", 5, 1, False),
        ("roster_null_grade", 4, 2, True),
        ("roster_grade_range", 4, 1, False),
        ("roster_unknown_school", 4, 3, False),
        ("budget_null_year", 5, 1, False),
        ("budget_null_seats", 3, 1, True),
        ("budget_grade_range", 3, 1, False),
        ("budget_repeated_grade", 3, 2, False),
    ]


def capacity_distinct_students():
    enrollments = [(1, day(7), None)] * 2 + [
        (2, day(1), day(7)),
        (3, None, None),
        (None, day(1), None),
    ]
    return {
        "roster": [
            make_enrollment(student_id, None, 1, NOW, *dates)
            for student_id, *dates in enrollments
        ],
        "budget": [seats(None, 1.0, 3), seats(None, 1.0, 3), seats("A", 1.0, 2)],
    }, [(None, 1, 6, 5, 3, 1, 5), ("A", 1, 2, 0, 0, 0, 2)]


def most_overfull_grades():
    school_grades = [
        ("B", 1),
        ("B", 2),
        ("B", 3),
        ("A", 2),
        ("A", 1),
        ("C", 1),
        (None, 1),
        ("X", 1),
    ]
    return {
        "roster": [
            make_enrollment(1, *key) for key in [*school_grades, ("C", 1), ("D", 1)]
        ],
        "budget": [seats(*key, 0) for key in school_grades] + [seats("D", 1, 1)],
    }, [
        ("Woods", 1, "C", 1, 2, 0, 2),
        ("Woods", 2, "A", 1, 1, 0, 1),
        ("Woods", 3, "A", 2, 1, 0, 1),
        ("Woods", 4, "B", 1, 1, 0, 1),
        ("Woods", 5, "B", 2, 1, 0, 1),
        (None, 1, "X", 1, 1, 0, 1),
        (None, 2, None, 1, 1, 0, 1),
    ]


def overflow_transfers():
    capacity = {"A": -9, "B": 1, "C": 1, "D": 4, "X": 0, "Y": 5}
    return {
        "roster": [make_enrollment(1, school, 1) for school in "AAABBBBX"],
        "budget": [seats(school, 1, count) for school, count in capacity.items()]
        + [seats("C", 2, 9)],
    }, [
        ("Woods", 1, "A", "D", 3),
        ("Woods", 1, "B", "D", 1),
        ("Woods", 1, "B", "C", 1),
        ("Woods", 1, "B", None, 1),
        (None, 1, "X", None, 1),
    ]


def capacity_as_of():
    as_of_date = date(2026, 8, 17)
    next_day = date(2026, 8, 18)
    on_time_ts = datetime(2026, 8, 17, 23, 59, 59)
    late_ts = datetime(2026, 8, 18)
    return {
        "roster": [
            *[make_enrollment(1, "A", 1, entry=next_day, recorded=on_time_ts)] * 2,
            make_enrollment(2, "A", 1, entry=as_of_date, recorded=late_ts),
            make_enrollment(3, "A", 1, entry=next_day, recorded=late_ts),
            make_enrollment(4, "A", 1, entry=as_of_date),
            make_enrollment(5, "A", 1, BEFORE, entry=as_of_date, recorded=on_time_ts),
            make_enrollment(6, None, 1, recorded=on_time_ts),
            make_enrollment(7, None, 1, entry=as_of_date, recorded=late_ts),
            make_enrollment(8, "B", 1, recorded=late_ts),
            make_enrollment(9, "C", 1, recorded=on_time_ts),
        ],
        "budget": [seats("A", 1, 2), seats("B", 2, 4)]
        + [seats(s, 1, 1) for s in ("A", "B", None)],
    }, [
        ("A", 1, 3, 2, 1, 1, 1, True),
        (None, 1, 1, 1, 1, 0, 0, False),
        ("B", 1, 1, 0, 0, 0, 1, False),
        ("B", 2, 4, 0, 0, 0, 4, False),
    ]


def grade_demographics():
    return {
        "roster": [
            make_enrollment(student_id, "A", 1) for student_id in (1, 1, 2, 3, 4, None)
        ],
        "student_profiles": [
            (1, None, None, "Spanish", "F", True),
            (2, None, None, " Englsh", "pending", None),
            (3, None, None, "", "Reduced", False),
        ],
    }, [("A", 1, 4, 3, 1, 2, 1)]


def budget_reload_diff():
    existing_rows = [(1.0, 5), (1.0, 5), (2.5, 7), (None, None)]
    return {
        "sheet_rows": tab("Alder", HEADER, ("1", "10"), ("2", "7"), (None, "17")),
        "budget": [seats("A", *row) for row in existing_rows]
        + [seats("A", 2.0, 7, BEFORE)],
    }, [
        (1, 2.0, None, 7, 7, "added"),
        (1, 2.5, 7, None, -7, "removed"),
        (1, None, 0, 17, 17, "changed"),
    ]


def budget_total_reconcile():
    reconciled_rows = [
        seats("A", 1, 4),
        seats("A", 1, 4),
        seats("A", None, 8),
        seats("A", None, None),
    ]
    return {
        "budget": [
            *reconciled_rows,
            seats("B", 1, 4),
            seats("B", None, 3),
            seats(None, 1, 2, None),
        ]
        + [seats("A", None, 0, BEFORE)] * 2
    }, [
        (NOW, 1, 8, 1, 8, 0, "ok"),
        (NOW, 2, 4, 1, 3, -1, "mismatch"),
        (None, None, 2, 0, None, None, "no_total"),
        (BEFORE, 1, 0, 2, 0, 0, "several_totals"),
    ]


def sheet_tab_check():
    body_rows = [("K", "5"), HEADER, ("Total", "5"), ("", "5")]
    return {
        "sheet_rows": tab("Alder", ("1", "9"), HEADER, *body_rows)
        + tab("Birch", HEADER, ("1", "many"))
        + tab("Cedar", ("1", "5"))
        + tab("dogwood", HEADER, ("1", "5"))
    }, [
        ("Alder", "ok", 1, 1, 2),
        ("Birch", "no_rows", 2, 0, 0),
        ("Cedar", "no_header", 3, None, 0),
        ("Dogwood", "missing", 4, None, 0),
        ("dogwood", "unlisted", None, None, 0),
    ]


EXPORTS = [
    make_sheet_export(1, "Alder", 2, "HEADER", "1,5", "1,5", ",10"),
    make_sheet_export(2, "Alder", 1, "HEADER", "x,1"),
    make_sheet_export(3, "Birch", 1, "HEADER", "K,7"),
    make_sheet_export(4, "Birch", 1),
    make_sheet_export(5, "Cedar", 1, "1,5"),
    make_sheet_export(6, "Dogwood ", 1, "HEADER", "1,5"),
]


def sheet_export_check():
    expected = [
        ("ok", 3),
        ("no_rows", 0),
        ("ok", 1),
        ("empty", 0),
        ("no_header", 0),
        ("unlisted", 0),
    ]
    return {"sheet_files": EXPORTS}, [
        (*export[:3], *result) for export, result in zip(EXPORTS, expected)
    ]


def rollover_readiness():
    school_grades = [("A", 1), ("A", 2), ("A", 2), ("A", None), ("D", 1)]
    return {
        "sheet_files": EXPORTS,
        "roster": [make_enrollment(1, *key, NEXT) for key in school_grades]
        + [make_enrollment(1, "C", 1)],
    }, [
        ("Alder", 1, "A", "ok", 2, 1, 10, 2),
        ("Birch", 2, "B", "stale", 2, 3, 7, 0),
        ("Cedar", 3, "C", "unusable", 1, None, 0, 0),
        ("Dogwood", 4, "D", "missing", 0, None, 0, 1),
    ]


def enrollment_forecast():
    return {
        "roster": [
            make_enrollment(student_id, "A", 1, BEFORE) for student_id in (1, 1, 2)
        ],
        "intent": [
            make_response(1, 1, "Yes"),
            make_response(2, 2, "Yes"),
            make_response(3, 2, "No"),
        ],
        "registrations": [
            make_registration(n, student_id, "Alder School")
            for n, student_id in enumerate([1, 5, 5])
        ]
        + [make_registration(9, 6, "Birch School", "K")],
        "budget": [
            seats("A", 2.5, 4),
            seats("A", 2, 4),
            seats("A", 3, 1),
            seats("A", None, 99),
        ],
    }, [
        (1, "A", "2", 1, 1, 2, 8),
        (1, "A", "3", 0, 0, 0, 1),
        (1, "A", "total", 1, 1, 2, 9),
        (2, "B", "0", 1, 0, 1, None),
        (2, "B", "total", 1, 0, 1, 0),
    ]


def forecast_accuracy():
    forecasts = [(1, 1, 2), (1, 1, 2), (1, None, 9), (2, 1, 3), (99, 1, 3)]
    return {
        "forecast": [
            (program, None, grade, None, None, total)
            for program, grade, total in forecasts
        ],
        "roster": [make_enrollment(1, "A", 1)] * 2
        + [make_enrollment(2, "A", 2), make_enrollment(3, "B", 1, BEFORE)],
    }, [(1, 4, 2, 4, 1.0, 2.0), (2, 3, 0, 3, None, None)]


def survey_drop_reasons():
    dropped_responses = [
        make_response(2, None, "No", program=None),
        make_response(3, 1, "yes"),
        make_response(4, 1, "Maybe", grade=None, to="TBD"),
        make_response(5, 1, "Maybe", grade="first", to="elsewhere"),
        make_response(6, 1, "Yes", grade="12th Grade"),
    ]
    reasons = ["not_returning", "undecided", "unknown_grade", "graduating"]
    return {
        "roster": [make_enrollment(1, "A", 1)] * 3,
        "intent": [make_response(1, 1, "Yes")] * 2 + dropped_responses,
    }, [
        (1, "kept", 2, 6),
        (None, "not_rostered", 1, 0),
        *[(1, reason, 1, 0) for reason in reasons],
    ]


def survey_grade_check():
    survey_grades = [(1, 1, "K"), (1, 1, "K"), (2, 2, "K"), (3, 2, None), (4, 3, "K")]
    roster_grades = [(1, 0), (1, 1), (2, 0), (3, None)]
    return {
        "roster": [
            make_enrollment(student_id, "A", grade, BEFORE)
            for student_id, grade in roster_grades
        ],
        "intent": [
            make_response(n, student_id, "Yes", label)
            for n, student_id, label in survey_grades
        ],
    }, [("K", 1, 1, 1, True), ("K", 0, 1, 1, False), (None, 0, None, 1, False)]


def survey_follow_up():
    roster_grades = [(1, None), (2, 11), (2, 12), (3, 1), (4, 1), (5, 1)]
    responses = [(3, "Yes", at(1)), (3, "Maybe", at(1)), (4, None, at(1))]
    responses += [(4, "No", None), (5, "No", None)]
    return {
        "roster": [
            make_enrollment(student_id, "A", grade, BEFORE)
            for student_id, grade in roster_grades
        ],
        "intent": [
            make_response(n, *fields, when=ts)
            for n, (*fields, ts) in enumerate(responses)
        ],
    }, [
        (1, "A", None, "no_response", None),
        (3, "A", 1, "undecided", 1),
        (4, "A", 1, "unreadable", 2),
    ]


def survey_response_rate():
    return {
        "roster": [
            make_enrollment(student_id, "A", 1, BEFORE)
            for student_id in (1, 1, 2, None)
        ]
        + [make_enrollment(1, None, None, BEFORE), make_enrollment(3, "A", 1)],
        "intent": [
            make_response(1, 1, None),
            make_response(2, 1, "No"),
            make_response(3, None, "Yes"),
        ],
    }, [("A", 1, 2, 1, 0.5), (None, None, 1, 1, 1.0)]


def survey_vs_actual():
    responses = [(1, "No"), (1, "Yes"), (2, "Yes"), (3, "yes"), (4, "Yes")]
    return {
        "roster": [
            make_enrollment(student_id, "A", 1, BEFORE) for student_id in (1, 2, 3)
        ]
        + [make_enrollment(student_id, "B", 2) for student_id in (1, 1, 4)],
        "intent": [make_response(n, *fields) for n, fields in enumerate(responses)],
    }, [(1, "Yes", 2, 1, 0.5), (1, "Other", 1, 0, 0.0)]


def feeder_flows():
    intents = [(n, "Yes", "To Birch", 1) for n in (1, 2, 3, 4, None)]
    intents += [
        (4, "No", "To Birch", 1),
        (5, "Maybe", "To Cedar", 1),
        (6, "Yes", "To Birch", 2),
    ]
    responses = [
        make_response(n, *intent[:2], None, *intent[2:])
        for n, intent in enumerate(intents)
    ]
    return {"intent": responses}, [(1, 2, 3, 0.75), (1, 3, 1, 0.25)]


def teacher_load():
    assignments = [
        (1, "A", 7),
        (1, "A", 7),
        (1, "A", 8),
        (2, "A", 7),
        (2, "A", None),
        (2, "B", 8),
    ]
    roster = [
        (student_id, school, 1, NOW, teacher_id)
        for student_id, school, teacher_id in assignments
    ]
    return {"roster": roster}, [
        (NOW, "A", 7, 2, 1, 1.5),
        (NOW, "A", 8, 1, 1, 0.5),
        (NOW, "B", 8, 1, 0, 1.0),
    ]


def enrollment_year_over_year():
    return {
        "roster": [
            make_enrollment(student_id, "A", 1, BEFORE) for student_id in (1, 1, 2)
        ]
        + [
            make_enrollment(3, "A", 1),
            make_enrollment(4, "B", 1),
            make_enrollment(None, "C", 1),
        ],
        "budget": [seats("A", 1.5, 2, None), seats("A", 1, 2, BEFORE)]
        + [seats("A", 1, 3), seats("A", 2, 1)],
    }, [
        ("A", 1, 2, 1, 4, 3, -0.5, -1),
        ("A", 2, 0, 0, None, 1, None, None),
        ("B", 1, 0, 1, None, None, None, None),
    ]


def cohort_retention():
    current_roster = [
        make_enrollment(1, "A", None),
        make_enrollment(1, "B", 2),
        make_enrollment(2, "B", 2),
        make_enrollment(3, None, 2),
    ]
    return {
        "roster": [
            make_enrollment(student_id, "A", 1, BEFORE)
            for student_id in (1, 1, 2, 3, 4, None)
        ]
        + [*current_roster, make_enrollment(4, "A", 0, "23-24")]
    }, [(BEFORE, "A", 1, 4, 1, 1, 2, 0.25), ("23-24", "A", 0, 1, 0, 0, 1, 0.0)]


def overfull_periods():
    enrollments = [
        (1, 1, None),
        (1, 2, 9),
        (2, 3, 5),
        (3, 5, 8),
        (4, 6, 7),
        (5, 9, None),
        (6, 2, 2),
    ]
    return {
        "roster": [
            make_enrollment(n, "A", 1, BEFORE, day(start), end and day(end))
            for n, start, end in enrollments
        ],
        "budget": [seats("A", 1, 2, None), seats("A", 1, -1, BEFORE)],
    }, [
        (BEFORE, "A", 1, day(3), day(7), 1, 3, day(6)),
        (BEFORE, "A", 1, day(9), None, 1, 2, day(9)),
    ]


def roster_entry_lag():
    day_pairs = [(1, 2), (2, 4), (2, 4), (10, 20), (5, 5)]
    return {
        "roster": [
            make_enrollment(1, "A", 1, NOW, day(entry), None, at(recorded, 23))
            for entry, recorded in day_pairs
        ]
        + [make_enrollment(1, "A", 1), make_enrollment(None, None, None, None)]
    }, [
        (NOW, "A", 6, 5, 4, 0.8, 2, 10, 10, 2, day(2)),
        (None, None, 1, 0, 0, None, None, None, None, 0, None),
    ]


def conform_roster():
    valid_row = make_enrollment(1, "A", 1, NOW, day(1))
    invalid_rows = {
        "no_student": make_enrollment(None, "X", 1),
        "unknown_school": make_enrollment(2, "X", 99),
        "bad_year": make_enrollment(3, "A", 1, "2026-27"),
        "bad_grade": make_enrollment(4, "A", None),
        "bad_dates": make_enrollment(5, "A", 1, NOW, day(1), day(1)),
    }
    unnormalized_row = make_enrollment(1, " a", 1, "2026-2027", day(1))
    return {
        "roster": [valid_row, valid_row, unnormalized_row, *invalid_rows.values()]
    }, [
        (*valid_row, 3, 1, None),
        *[(*row, 1, 0, reason) for reason, row in invalid_rows.items()],
    ]


def flag_transitioning():
    codes = [(1, 502), (1, 502), (2, 501), (3, None)]
    return {
        "registrations": [make_registration(n, 7, None, code=code) for n, code in codes]
    }, [
        *[(1, 7, 502, "Yes")] * 2,
        (2, 7, 501, "No"),
        (3, 7, None, "No"),
    ]


def registration_reconcile():
    def make_export_row(number, registration_id, grade="2", when=at(1)):
        fields = {
            "r_registration_id": registration_id,
            "r_grade": grade,
            "r_completed_at": when,
        }
        return make_application(number, **fields)

    return {
        "registrations": [
            make_registration(n, None, None, when=at(1)) for n in (1, 2, 2, 3)
        ],
        "wide_export": [
            make_export_row(10, 1),
            make_export_row(11, 1, "K"),
            make_export_row(12, 2, None, at(2)),
        ]
        + [make_export_row(13, 3, when=None), make_export_row(14, 4)],
    }, [
        (2, "differs", "grade,completed_at", 12),
        (3, "missing_in_export", None, None),
        (4, "missing_in_feed", None, 14),
    ]


def registration_show_rate():
    id_pairs = enumerate([1, 1, 2, 3, 4, None])
    return {
        "registrations": [make_registration(*ids, "Birch School") for ids in id_pairs],
        "roster": [
            make_enrollment(1, "B", 1),
            make_enrollment(1, "A", 1),
            make_enrollment(2, None, 1),
        ]
        + [make_enrollment(3, "D", 1), make_enrollment(4, "B", 1, BEFORE)],
    }, [(2, "B", 4, 1, 2, 1, 0.25)]


def application_funnel():
    def make_offer(number, completed_at):
        return make_application(
            number,
            1,
            offered_at=at(2),
            r_registration_id=1,
            r_completed_at=completed_at,
        )

    no_offer_row = make_application(5, None, r_registration_id=5, r_completed_at=at(9))
    offer_rows = [
        make_offer(1, at(2, 12)),
        make_offer(2, at(4)),
        make_offer(3, at(1)),
        make_offer(4, None),
    ]
    return {
        "wide_export": [*offer_rows, no_offer_row, make_application(6, 2, None, None)]
    }, [
        (1, 2, 5, 1, 4, 4, 3, 0.75, 1.25),
        (None, None, 1, 1, 0, 0, 0, None, None),
    ]


def waitlist_offers():
    lottery_draws = enumerate([None, 5, 5, 9])
    waitlisted_rows = [
        make_application(n, 7, status="waitlisted", lottery_number=draw)
        for n, draw in lottery_draws
    ]
    return {
        "wide_export": waitlisted_rows
        + [
            make_application(8, 7, 2, status="waitlisted"),
            make_application(9, 7, status="Waitlisted"),
        ],
        "budget": [seats("A", 2, 2), seats("A", 2, 2)],
        "roster": [make_enrollment(1, "A", 2)] * 2,
    }, [
        (1, 7, 1, 2, 1, 2, True),
        (2, 7, 1, 2, 2, 2, True),
        (3, 7, 1, 2, 3, 2, False),
        (0, 7, 1, 2, 4, 2, False),
        (8, 7, 2, 2, 1, 0, False),
    ]


def sibling_seat_assignment():
    # Student 1 is linked to sibling 21 only transitively, via student 20. Student 2 is already
    # enrolled but has no sibling, and student 3's sibling withdrew on the lottery date.
    term_start = date(2025, 9, 1)
    lottery_date = date(2026, 3, 2)
    return {
        "wide_export": [
            make_application(1, 1, lottery_number=9, guardian_email=" Kin@example.org"),
            make_application(2, 2, lottery_number=2, choice_rank=1),
            make_application(3, 2, 2, lottery_number=2, choice_rank=2),
            make_application(4, 3, lottery_number=1, guardian_phone="777"),
        ],
        "student_profiles": [
            (20, "kin@example.org", "5-55"),
            (21, None, "555"),
            (22, None, "777"),
        ],
        "roster": [
            make_enrollment(student_id, "A", 5, BEFORE, term_start)
            for student_id in (2, 21)
        ]
        + [make_enrollment(22, "A", 5, BEFORE, term_start, lottery_date)],
        "forecast": [(1, None, 2, 1), (2, None, 2, 1)],
    }, [(1, 1, 1, 2, True), (2, 3, 2, 2, False), (3, None, None, None, None)]


APPLICANTS = [
    applicant(1, 1, " ANN", guardian_email="old@example.org", submitted_at=at(1)),
    applicant(2, 1, "Anni"),
    applicant(3, 2, "Annik", guardian_email=" ", submitted_at=at(2)),
    applicant(4, 3, "Annikka", submitted_at=at(2)),
    applicant(5, 4, "Ann", born=day(2)),
    applicant(6, None, "Ann"),
]


def duplicate_applicants():
    return {"wide_export": APPLICANTS}, [(1, 2, 1), (2, 3, 2)]


def merge_applicant_records():
    merged_record = (2, 3, 4, "Annikka", "Vale", day(1), "old@example.org", None)
    return {
        "wide_export": APPLICANTS,
        "roster": [make_enrollment(2, "A", 1), make_enrollment(3, "A", 1)],
    }, [
        *[(student_id, *merged_record) for student_id in (1, 2, 3)],
        (4, 4, 1, 1, "Ann", "Vale", day(2), None, None),
    ]


def school_dim_check():
    return {}, [("full_name", "Birch School", 2, 2), ("destination", "To Birch", 2, 2)]


def unmapped_labels():
    return {
        "roster": [make_enrollment(1, school, 1) for school in ("A", "a", "a", None)],
        "registrations": [
            make_registration(1, 1, ""),
            make_registration(2, 1, "Birch School"),
        ],
        "intent": [
            make_response(1, 1, "No", "K", "TBD"),
            make_response(2, 1, "No", "1", "Away", 99),
        ],
    }, [
        ("roster.school_name", "a", 2),
        ("registrations.school_name", "", 1),
        ("intent.school_attending", "Away", 1),
        ("intent.program_id", "99", 1),
        ("intent.grade", "1", 1),
    ]


def school_label_suggestions():
    raw_names = [
        " BIRCH school",
        " BIRCH school",
        "Aldr Schol",
        "Cdr Schol",
        "Cedar School",
        None,
    ]
    return {"registrations": [make_registration(1, 1, name) for name in raw_names]}, [
        (" BIRCH school", 2, 2, "Birch School", 0),
        ("Aldr Schol", 1, 1, "Alder School", 2),
        ("Cdr Schol", 1, None, None, None),
    ]


# Each example function is named after its REPORTS key and returns (input tables, expected rows).
EXAMPLES = {
    name: example for name, example in list(globals().items()) if name in REPORTS
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(spark, tmp_path, name):
    input_tables, expected = EXAMPLES[name]()
    (tmp_path / name).mkdir()
    for table_name, rows in ({"school_dim": SCHOOLS} | input_tables).items():
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], rows),
            tmp_path / name / f"{table_name}.parquet",
        )
    assert_rows(REPORTS[name](spark, str(tmp_path / name)), expected)
