"""Streaming ingestion of families' intent-to-return responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatledger.plans.cohort.answers import get_latest_responses
from seatledger.sources.outputs import Outputs
from seatledger.sources.quarantine import set_aside
from seatledger.streaming.feeds import append_once, start_stream

STORED_COLUMNS = (
    "student_id",
    "response_id",
    "grade",
    "student_returning",
    "school_attending",
    "program_id",
    "submitted_at",
)


def maintain_latest_intent(
    intent: DataFrame, outputs: Outputs, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert each student's latest response, and quarantine responses with a null `student_id`.

    The state store holds the latest response so far, so a late-arriving older one is ignored.
    """
    latest = get_latest_responses(intent.select(*STORED_COLUMNS))
    rejected = set_aside(
        intent.filter(F.col("student_id").isNull()), "intent", "null_student_id"
    )
    write_quarantine = partial(append_once, outputs.quarantine("latest_intent"))
    upsert = outputs.latest_intent.upsert
    return [
        start_stream(latest, "latest_intent", outputs, upsert, interval, "update"),
        start_stream(
            rejected, "anonymous_responses", outputs, write_quarantine, interval
        ),
    ]
