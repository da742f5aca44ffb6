"""Test that each stream recovers from a mid-batch failure and then handles late-arriving data."""

import os
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seatledger.jobs.budget import import_budget
from seatledger.schemas import (
    BUDGET,
    CAPACITY,
    INTENT,
    REGISTRATIONS,
    ROSTER,
    SHEET_FILES,
)
from seatledger.sources import stream_state
from seatledger.streaming import budget, intent, registrations, roster
from seatledger.streaming.feeds import await_all, read_feed
from tests.building import HEADER, YEAR, make_arrow_table, assert_rows, make_df
from tests.stopping import stop_at_commit


class FileStreamSource:
    """A file stream source where each delivery writes one file, read as one micro-batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = count(1)
        self.stream = read_feed(spark, folder, schema, files_per_batch=1)

    def deliver(self, *rows):
        file_number = next(self.numbers)
        path = self.folder / f"{file_number}.parquet"
        pq.write_table(make_arrow_table(self.schema, rows), path)
        os.utime(path, (file_number, file_number))


@pytest.fixture
def feed(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    feed_ids = count()
    return lambda schema: FileStreamSource(
        spark, tmp_path / f"feed{next(feed_ids)}", schema
    )


@pytest.fixture(params=[False, True], ids=["before a commit", "after a commit"])
def stop_and_resume(request, outputs):
    def run(start_stream, commit):
        with stop_at_commit(outputs.folder, commit, request.param):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                await_all(start_stream())
        await_all(start_stream())

    return run


def make_timestamp(day, hour=0):
    return datetime(2026, 8, day, hour)


def make_enrollment(student_number, school, grade, recorded_at=None, year=YEAR):
    return student_number, school, grade, year, None, None, None, recorded_at


def make_registration(
    registration_id, student_id, completed_at, school="Alder Elementary"
):
    return registration_id, student_id, "Ari", "Vale", school, "K", None, completed_at


def test_capacity_counts_every_row_exactly_once(feed, outputs, stop_and_resume):
    budget_df = make_df(
        BUDGET,
        [(1.0, 4, "AE", 10, YEAR), (2.0, 5, "AE", 10, YEAR), (1.0, 2, None, 1, YEAR)],
    )
    source = feed(ROSTER)

    def start_stream():
        return roster.maintain_capacity(source.stream, budget_df, YEAR, outputs)

    await_all(start_stream())
    assert_rows(outputs.capacity.read().select("student_count"), [(0,)] * 3)
    source.deliver(
        make_enrollment(1, "AE", 1, make_timestamp(9)), make_enrollment(2, "AE", None)
    )
    source.deliver(
        make_enrollment(1, "AE", 1, make_timestamp(9)), make_enrollment(3, None, 1)
    )
    stop_and_resume(start_stream, commit=1)
    source.deliver(
        make_enrollment(4, "AE", 1, make_timestamp(1)),
        make_enrollment(5, "AE", 1, year="25-26"),
    )
    await_all(start_stream())

    counts_df = outputs.capacity.read().select(
        "school_name", "grade_level", "student_count"
    )
    assert_rows(counts_df, [("AE", 1, 3), ("AE", 2, 0), (None, 1, 1)])
    assert outputs.quarantine("capacity_stream").read().count() == 1


def test_restart_republishes_capacity_from_state_with_current_year_and_budget(
    feed, outputs
):
    outputs.capacity.replace(make_df(CAPACITY, [("old", 1, 1, 1, 0, 1.0, "25-26", 1)]))
    source = feed(ROSTER)

    def restart_stream(seats):
        budget_df = make_df(BUDGET, [(1.0, seats, "AE", 10, YEAR)])
        await_all(roster.maintain_capacity(source.stream, budget_df, YEAR, outputs))
        return outputs.capacity.read().select(
            "year", "student_count", "budgeted_enrollment"
        )

    assert_rows(restart_stream(4), [(YEAR, 0, 4)])
    source.deliver(make_enrollment(1, "AE", 1))
    assert_rows(restart_stream(4), [(YEAR, 1, 4)])
    assert_rows(restart_stream(9), [(YEAR, 1, 9)])


def test_table_rejects_writes_from_a_different_checkpoint(
    feed, outputs, schools, monkeypatch
):
    source = feed(REGISTRATIONS)
    source.deliver(make_registration(1, 1, make_timestamp(1)))
    await_all(registrations.append_new_students(source.stream, schools, outputs))
    source.deliver(make_registration(2, 2, make_timestamp(2)))
    monkeypatch.setattr(
        outputs, "checkpoint", lambda name: f"{outputs.folder}/fresh/{name}"
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        await_all(registrations.append_new_students(source.stream, schools, outputs))
    assert outputs.new_students.read().count() == 1


def test_small_batch_prunes_most_history_files(feed, outputs, monkeypatch):
    monkeypatch.setattr(stream_state, "ROWS_PER_BUCKET", 10)
    original_read_for = stream_state.HistoryTable.read_for
    scan_ratios = []

    def read_and_record_scan_ratio(history, keys):
        result_df = original_read_for(history, keys)
        scan_ratios.append(
            len(result_df.inputFiles()) / len(history.read().inputFiles())
        )
        return result_df

    monkeypatch.setattr(
        stream_state.HistoryTable, "read_for", read_and_record_scan_ratio
    )
    registration_source = feed(REGISTRATIONS)
    roster_source = feed(ROSTER)
    roster_source.deliver(
        *[make_enrollment(n, f"S{n}", 1, make_timestamp(5)) for n in range(300)]
    )
    roster_source.deliver(make_enrollment(7, "S7", 1, make_timestamp(2)))
    registration_source.deliver(make_registration(1, 7, make_timestamp(1)))
    budget_df = make_df(BUDGET, [(1.0, 2, f"S{n}", n, YEAR) for n in range(300)])

    await_all(
        registrations.match_to_roster(
            registration_source.stream, roster_source.stream, YEAR, outputs
        )
    )
    assert scan_ratios[-1] < 0.1
    assert_rows(
        outputs.registration_status(YEAR).read(),
        [(1, 7, make_timestamp(1), make_timestamp(2), "rostered")],
    )
    await_all(roster.alert_full_grades(roster_source.stream, budget_df, YEAR, outputs))
    assert len(scan_ratios) == 3 and scan_ratios[-1] < 0.15
    assert_rows(
        outputs.full_grade_alerts(YEAR).read(), [("S7", 1, 2, 2, make_timestamp(5))]
    )


@pytest.mark.parametrize("commit", [3, 4])
def test_late_row_backdates_alert(feed, outputs, stop_and_resume, commit):
    budget_df = make_df(
        BUDGET, [(1.0, 1, "AE", 10, YEAR)] * 2 + [(2.0, 0, "AE", 10, YEAR)]
    )
    source = feed(ROSTER)
    alerts = outputs.full_grade_alerts(YEAR)

    def start_stream():
        return roster.alert_full_grades(source.stream, budget_df, YEAR, outputs)

    source.deliver(
        make_enrollment(1, "AE", 1, make_timestamp(5)),
        make_enrollment(2, "AE", 1),
        make_enrollment(3, "AE", 2, make_timestamp(1)),
    )
    source.deliver(
        make_enrollment(4, "AE", 1, make_timestamp(9)),
        make_enrollment(4, "AE", 1, make_timestamp(9)),
    )
    stop_and_resume(start_stream, commit)
    assert_rows(alerts.read(), [("AE", 1, 2, 3, make_timestamp(9))])
    source.deliver(make_enrollment(6, "AE", 1, make_timestamp(2)))
    await_all(start_stream())
    assert_rows(alerts.read(), [("AE", 1, 2, 4, make_timestamp(5))])


def test_alerts_use_updated_budget_after_restart(feed, outputs):
    source = feed(ROSTER)
    for day, seats, filled_on in [(1, 1, 1), (2, 1, 1), (3, 9, None), (4, 3, 3)]:
        source.deliver(make_enrollment(day, "AE", 1, make_timestamp(day)))
        budget_df = make_df(BUDGET, [(1.0, seats, "AE", 10, YEAR)])
        await_all(roster.alert_full_grades(source.stream, budget_df, YEAR, outputs))
        expected = (
            [("AE", 1, seats, day, make_timestamp(filled_on))] if filled_on else []
        )
        assert_rows(outputs.full_grade_alerts(YEAR).read(), expected)


def test_older_response_does_not_overwrite_newer_response(
    feed, outputs, stop_and_resume
):
    source = feed(INTENT)

    def make_response(response_id, student_id, answer, submitted_at):
        return (
            response_id,
            student_id,
            None,
            None,
            answer,
            None,
            None,
            None,
            submitted_at,
        )

    def start_stream():
        return intent.maintain_latest_intent(source.stream, outputs)

    source.deliver(
        make_response(1, 1, "Yes", make_timestamp(5)),
        make_response(2, 2, "Yes", make_timestamp(5)),
        make_response(3, None, "", None),
    )
    source.deliver(make_response(4, 2, None, make_timestamp(5)))
    stop_and_resume(start_stream, commit=2)
    source.deliver(
        make_response(5, 1, "No", make_timestamp(1)),
        make_response(6, 1, "No", None),
        make_response(2, 2, "Yes", make_timestamp(5)),
    )
    await_all(start_stream())

    latest_df = outputs.latest_intent.read().select(
        "student_id", "response_id", "student_returning"
    )
    assert_rows(latest_df, [(1, 1, "Yes"), (2, 4, None)])
    assert outputs.quarantine("latest_intent").read().count() == 1


def test_registrations_are_deduplicated(feed, outputs, schools, stop_and_resume):
    source = feed(REGISTRATIONS)
    first = make_registration(1, 7, make_timestamp(9))
    second = make_registration(2, 7, None, "Unknown Academy")

    def start_stream():
        return registrations.append_new_students(source.stream, schools, outputs)

    source.deliver(first, first)
    source.deliver(second)
    stop_and_resume(start_stream, commit=1)
    source.deliver(first, second, make_registration(3, None, make_timestamp(1)))
    await_all(start_stream())

    stored_df = outputs.new_students.read().select(
        "registration_id", "student_id", "school"
    )
    assert_rows(stored_df, [(1, 7, "AE"), (2, 7, None), (3, None, "AE")])


def test_late_registration_updates_historical_counts(
    feed, outputs, schools, stop_and_resume
):
    source = feed(REGISTRATIONS)

    def start_stream():
        return registrations.track_registration_pace(source.stream, schools, outputs)

    source.deliver(
        make_registration(1, 1, make_timestamp(7, 23)), make_registration(2, 2, None)
    )
    source.deliver(make_registration(3, 3, make_timestamp(1), "Unknown Academy"))
    stop_and_resume(start_stream, commit=1)
    source.deliver(
        make_registration(1, 1, make_timestamp(7, 23)),
        make_registration(4, 4, make_timestamp(1)),
    )
    await_all(start_stream())

    known_school_rows = [
        (10, date(2026, 8, d), int(d in (1, 7)), 2 if d == 7 else 1)
        for d in range(1, 14)
    ]
    unknown_school_rows = [
        (None, date(2026, 8, d), int(d == 1), 1) for d in range(1, 8)
    ]
    assert_rows(
        outputs.registration_pace.read(), known_school_rows + unknown_school_rows
    )


def test_roster_matching_is_independent_of_arrival_order(
    feed, outputs, stop_and_resume
):
    registration_source = feed(REGISTRATIONS)
    roster_source = feed(ROSTER)
    completed_at = make_timestamp(1)
    tolerance = timedelta(days=180)
    epsilon = timedelta(microseconds=1)

    def start_stream():
        return registrations.match_to_roster(
            registration_source.stream, roster_source.stream, YEAR, outputs
        )

    registration_source.deliver(
        make_registration(1, 1, completed_at),
        make_registration(3, 3, completed_at),
        make_registration(4, None, completed_at),
    )
    roster_source.deliver(
        make_enrollment(2, "AE", 0, completed_at + tolerance),
        make_enrollment(None, "AE", 0, completed_at),
    )
    registration_source.deliver(
        make_registration(2, 2, completed_at),
        make_registration(5, 2, None),
        make_registration(1, 1, completed_at),
    )
    roster_source.deliver(
        make_enrollment(1, "AE", 0, make_timestamp(9)),
        make_enrollment(3, "AE", 0, completed_at + tolerance + epsilon),
    )
    stop_and_resume(start_stream, commit=2)
    roster_source.deliver(
        make_enrollment(1, "BM", 0, completed_at - tolerance),
        make_enrollment(1, "BM", 0, completed_at - tolerance - epsilon),
    )
    await_all(start_stream())

    assert_rows(
        outputs.registration_status(YEAR).read(),
        [
            (1, 1, completed_at, completed_at - tolerance, "rostered"),
            (2, 2, completed_at, completed_at + tolerance, "rostered"),
            (3, 3, completed_at, None, "unmatched"),
            (4, None, completed_at, None, "unmatched"),
            (5, 2, None, None, "unmatched"),
        ],
    )


def test_only_newer_valid_export_overwrites_school_budget(
    feed, outputs, schools, stop_and_resume
):
    unaffected_rows = [
        (1.0, 5, "BM", 9, None),
        (1.0, 5, "AE", 10, "27-28"),
        (1.0, 5, None, None, "27-28"),
    ]
    import_budget(
        make_df(BUDGET, [*unaffected_rows, (8.0, 9, "BM", 9, "27-28")]), outputs
    )
    source = feed(SHEET_FILES)

    def make_export(file_id, tab, day, *lines):
        return file_id, tab, make_timestamp(day), "\n".join([",".join(HEADER), *lines])

    def start_stream():
        return budget.maintain_budget(source.stream, schools, "27-28", outputs)

    source.deliver(make_export(1, "Birch", 2, "6,1", "7,1"))
    source.deliver(make_export(2, "Birch", 5, "6,2"), make_export(3, "Alder Elem.", 5))
    stop_and_resume(start_stream, commit=4)
    source.deliver(
        make_export(4, "Birch", 3, "6,3"), make_export(5, "Birch", 9, "6,pending")
    )
    await_all(start_stream())

    assert_rows(outputs.budget.read(), [*unaffected_rows, (6.0, 2, "BM", 9, "27-28")])
    assert_rows(
        outputs.quarantine("budget_stream").read().select("file_id"), [(3,), (5,)]
    )
