"""Jobs that clean records for downstream use. Rerunning a job overwrites its tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.plans.admissions import families
from seatledger.plans.roster.conforming import conform_roster_rows
from seatledger.run_log import report_problems
from seatledger.scratch import cached
from seatledger.sources.outputs import Outputs


def conform_roster(roster: DataFrame, school_dim: DataFrame, outputs: Outputs) -> int:
    """Write the clean roster, quarantine invalid rows, and return the quarantined row count."""
    is_valid = F.col("problem").isNull()
    quarantine = outputs.quarantine("conform_roster")
    with cached(conform_roster_rows(roster, school_dim)) as conformed:
        message = "distinct roster rows cannot be used"
        invalid_count = report_problems(
            conformed.filter(~is_valid), message, table=quarantine, show=["problem"]
        )
        outputs.clean_roster.replace(conformed.filter(is_valid).drop("problem"))
    return invalid_count


def merge_applicant_records(
    export: DataFrame, roster: DataFrame, outputs: Outputs, max_edits: int = 2
) -> None:
    """Write one master record per child and the mapping from student id to master id."""
    outputs.master_ids.replace(families.master_ids(export, roster, max_edits))
    outputs.children.replace(
        families.build_master_records(export, outputs.master_ids.read())
    )
