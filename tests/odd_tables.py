"""Generate small random input tables that cover the edge cases the inputs may contain.

All values are synthetic, and much of the text is deliberately malformed. Values are drawn from
short lists to produce key collisions, tied timestamps and a heavily skewed key.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from seatledger import schemas
from tests.building import (
    EXPORT_SCHEMA,
    FORECAST_SCHEMA,
    GRID_SCHEMA,
    HEADER,
    PROFILES_SCHEMA,
    make_arrow_table,
)

SCHOOLS = [
    "AE",
    "AE",
    "AE",
    "BM",
    "BM",
    "ae",
    " AE",
    "",
    "Ñ",
    "\U0001f3eb",
    "Ａ",
    'a,"b"\r\nc',
]
FULL_NAMES = [
    "Alder Elementary",
    "Alder Elementar",
    "Birch Middle",
    "Río",
    "Ri\u0301o",
    "x",
    "",
]
TYPED_NAMES = [
    *FULL_NAMES,
    " alder elementary ",
    "Aldr Elementry",
    "Rio",
    "ab",
    "Unknown",
    " ",
]
TABS = ["Alder", "Birch", "Arts+Tech", "Río & Sons'", "alder", "Alder ", ""]
DESTINATIONS = ["Birch", "High", "TBD", ""]
TYPED_DESTINATIONS = [*DESTINATIONS, " birch", "tbd", "Away", "away "]
YEARS = [
    "26-27",
    "26-27",
    "26-27",
    "25-26",
    "25-26",
    "24-25",
    "23-24",
    "27-28",
    "2026",
    "",
]
GRADES = [1, 1, 1, 0, 0, -1, 2, 11, 12, -2, 99]
LABELS = [
    "TK",
    "K",
    "k",
    "Kindergarten",
    "Kinder.",
    "1st Grade",
    "11th Grade",
    "12th Grade",
    "",
]
NUMBERS = [
    "1",
    "07",
    " 7",
    "\t+2\n",
    "9.0",
    "-0.5",
    ".5",
    "5.",
    "2.4e1",
    "1e15",
    "1e999",
    "9" * 20,
]
MALFORMED_NUMBERS = [
    "\xa03\u2003",
    "\u0663",
    "1,200",
    "6d",
    "nan",
    "inf",
    "1_0",
    "0x1",
    "Total",
    " ",
    'a"\r\nb',
]
ANSWERS = ["Yes", "Yes", "Yes", "Maybe", "Maybe", "No", "yes", "Yes ", ""]
NAMES = [
    "Ana",
    "ana ",
    "Anna",
    "An",
    "Zoë",
    "Zoe\u0308",
    "\U0001f642",
    "",
    "Bartholomew",
]
STATUSES = ["waitlisted", "waitlisted", "offered", "withdrawn", "Withdrawn", "accepted"]
PROGRAMS = [9, 9, 10, 10, 11, 100, 99, 8, 12, 77]


class RandomDataGenerator(random.Random):
    def pick(self, values):
        """Return a random element of `values`, or None with 10% probability."""
        return None if self.random() < 0.1 else self.choice(values)

    def student(self):
        return self.pick([1] * 20 + list(range(-1, 50)))

    def day(self):
        offsets = [-400, -1, 0, 0, 0, 1, 20, 50, 51, 52, 90, 123, 124, 300]
        dates = [date(2026, 8, 17) + timedelta(offset) for offset in offsets]
        return self.pick([*dates, date(1, 1, 2), date(9999, 12, 31)])

    def time(self):
        offsets = [-400, -181, -180, -162, -6, -1, 0, 0, 1, 180, 181]
        jitter = timedelta(microseconds=self.choice([0, 0, 1, -1, 9_000_000_000]))
        return self.pick(
            [datetime(2026, 8, 17) + timedelta(days) + jitter for days in offsets]
        )

    def sheet(self):
        cells = LABELS + NUMBERS + MALFORMED_NUMBERS
        rows = [
            [
                self.pick(cells),
                self.pick(NUMBERS * 2 + MALFORMED_NUMBERS),
                *[""] * self.randrange(5),
            ]
            for _ in range(self.choice([0, 1, 25, 25, 25]))
        ]
        for _ in range(self.choice([0, 1, 1, 1, 2])):
            padding = [None] * self.choice([0, 0, 0, 3, 4])
            rows.insert(
                self.randrange(5), [*padding, "\xa0" + HEADER[0], f"2027 {HEADER[1]}\n"]
            )
        return rows

    def csv_text(self):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.choice(["\n", "\r\n", "\n\n"]),
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerows(self.sheet())
        return self.choice(["", "\ufeff"]) + buffer.getvalue()

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 4)
        self.shuffle(rows)
        return rows


def write(folder: Path, seed: int, size: int = 1) -> str:
    """Write all input tables to `folder` as Parquet. A `size` of 0 produces empty tables."""
    rng = RandomDataGenerator(seed)
    pick = rng.pick

    def make_school(program_id):
        labels = rng.choice(SCHOOLS), rng.choice(FULL_NAMES), rng.choice(TABS)
        return (
            program_id,
            *labels,
            pick(DESTINATIONS + [None]),
            pick([1, 2, 3]),
            pick(["N", "S", ""]),
        )

    def make_enrollment():
        placement = (
            rng.student(),
            pick(SCHOOLS),
            pick(GRADES),
            pick(YEARS),
            pick(range(4)),
        )
        return *placement, rng.day(), rng.day(), rng.time()

    def make_budget_row():
        edge_case_grades = [
            1.5,
            -0.5,
            -0.0,
            2026.0,
            float("nan"),
            float("inf"),
            float("-inf"),
        ]
        seats = pick([0, -2, 1, 2, 3, 16, 80])
        return (
            pick(GRADES + edge_case_grades),
            seats,
            pick(SCHOOLS),
            pick(PROGRAMS),
            pick(YEARS),
        )

    def make_sheet_export(file_id):
        return (
            file_id,
            rng.choice(TABS),
            datetime(2026, 10, rng.randint(1, 2)),
            rng.csv_text(),
        )

    def make_response(response_id):
        identity = response_id, rng.student(), pick(NAMES), pick(LABELS)
        intent = pick(ANSWERS), pick(TYPED_DESTINATIONS), pick(PROGRAMS)
        return (
            *identity,
            *intent,
            "form",
            rng.time(),
            pick([None, "", "The bus is late", "the", "42"]),
        )

    def make_registration(registration_id):
        identity = registration_id, rng.student(), pick(NAMES), pick(NAMES)
        return (
            *identity,
            pick(TYPED_NAMES),
            pick(LABELS + NUMBERS + MALFORMED_NUMBERS),
            pick(range(5)),
            rng.time(),
        )

    registrations = [make_registration(i) for i in range(120 * size)]

    def make_application(application_id):
        birth_date = pick([date(2000, 1, 1), date(2000, 1, 1), date(2019, 5, 5)])
        email = pick(
            [
                "",
                " ",
                "12",
                *[f" Kin{rng.randrange(400)}@example.org" for _ in range(3)],
            ]
        )
        phone = pick(
            ["none", "\u0663", "1-2", *[f"({rng.randrange(400)})" for _ in range(3)]]
        )
        identity = (
            application_id,
            pick(range(150)),
            pick(NAMES),
            pick(NAMES),
            birth_date,
            email,
            phone,
        )
        seat_request = pick(PROGRAMS), pick(GRADES), pick([1, 2, 3]), pick(range(9))
        progress = pick(["friend", "advert"]), pick(STATUSES), rng.time(), rng.time()
        source = rng.choice(registrations)
        registration_fields = (
            source[0] + rng.choice([0, 0, 0, 100]),
            source[1],
            source[4],
            source[5],
            "code",
            source[7],
        )
        return (
            *identity,
            *seat_request,
            *progress,
            *[pick([value]) for value in registration_fields],
        )

    def make_profile(student_id):
        contacts = pick([f"kin{rng.randrange(400)}@example.org"]), pick(["12", ""])
        demographics = pick(["English", " ENGLISH", "Spanish", ""]), pick(
            ["F", "reduced ", "paid", ""]
        )
        return student_id, *contacts, *demographics, pick([True, False])

    def make_forecast_row():
        return (
            pick(PROGRAMS),
            pick(SCHOOLS),
            pick(GRADES),
            *[pick(range(-1, 4)) for _ in range(4)],
        )

    tabs = {tab: rng.sheet() for tab in TABS[1:] if size}
    grid = [
        (tab, index, *row)
        for tab, rows in tabs.items()
        for index, row in enumerate(rows)
    ]
    tables = {
        "school_dim": (
            schemas.SCHOOL_DIM,
            [make_school(n) for n in [*range(7, 13), 99, 100] if size],
        ),
        "roster": (
            schemas.ROSTER,
            rng.with_copies([make_enrollment() for _ in range(900 * size)]),
        ),
        "budget": (
            schemas.BUDGET,
            rng.with_copies([make_budget_row() for _ in range(250 * size)]),
        ),
        "budget_legacy": (
            schemas.BUDGET[:4],
            [make_budget_row() for _ in range(30 * size)],
        ),
        "sheet_rows": (f"{GRID_SCHEMA}, c5 string", grid),
        "sheet_files": (
            schemas.SHEET_FILES,
            [make_sheet_export(i) for i in range(25 * size)],
        ),
        "intent": (
            schemas.INTENT,
            rng.with_copies([make_response(n) for n in range(150 * size)]),
        ),
        "registrations": (schemas.REGISTRATIONS, rng.with_copies(registrations)),
        "wide_export": (
            EXPORT_SCHEMA,
            [make_application(i) for i in range(250 * size)],
        ),
        "forecast": (
            FORECAST_SCHEMA,
            rng.with_copies([make_forecast_row() for _ in range(80 * size)]),
        ),
        "student_profiles": (
            PROFILES_SCHEMA,
            [make_profile(i) for i in range(0, 90 * size, 2)],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), Path(folder, f"{name}.parquet"))
    return str(folder)
