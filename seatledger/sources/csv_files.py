"""Read and write comma-delimited CSV files with a header row and standard double quoting."""

import csv
import io
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from seatledger.errors import InputError
from seatledger.functions.cells import DECIMAL_PATTERN, is_blank
from seatledger.functions.measures import is_finite
from seatledger.schemas import STRING, conform_to_schema, quoted, build_schema
from seatledger.scratch import new_scratch_path
from seatledger.sources.folders import Folder

# By default Spark escapes with a backslash, treats NUL specially inside quotes, and trims values
# on write. Override these defaults for compatibility with other tools.
STANDARD_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CORRUPT_RECORD_COLUMN = "_malformed"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files with `schema`. A header that does not match it fails the query.

    The added `CORRUPT_RECORD_COLUMN` holds the text of each record with the wrong field count or
    an unparseable value. Numbers must be finite decimals: not '6d', '0x1p3' or 'NaN'. Spark parses
    only the columns that a query uses, so cache the DataFrame before filtering on that column.
    """
    raw_df = spark.read.options(**STANDARD_CSV_OPTIONS).csv(
        list(paths),
        schema=build_schema(
            **dict.fromkeys([*schema.names, CORRUPT_RECORD_COLUMN], STRING)
        ),
        header=True,
        enforceSchema=False,
        multiLine=True,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    raw_columns = [F.col(quoted(name)) for name in schema.names]
    parsed_columns = list(map(_parse_field, raw_columns, schema))
    has_parse_error = reduce(
        or_,
        [
            raw.isNotNull() & parsed.isNull()
            for raw, parsed in zip(raw_columns, parsed_columns)
        ],
    )
    corrupt_record = F.coalesce(
        CORRUPT_RECORD_COLUMN,
        F.when(has_parse_error, F.to_csv(F.struct(*raw_columns), STANDARD_CSV_OPTIONS)),
    )
    return raw_df.select(*parsed_columns, corrupt_record).toDF(
        *schema.names, CORRUPT_RECORD_COLUMN
    )


def require_headers(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise if there are no files or any is blank, as `read_csv` then has no header to validate."""
    lines = spark.read.text(list(paths))
    nonblank_file_count = (
        lines.filter(~is_blank(F.col("value")))
        .select("_metadata.file_path")
        .distinct()
        .count()
    )
    if nonblank_file_count < max(len(lines.inputFiles()), 1):
        raise InputError(f"a CSV header is missing at {', '.join(paths)}")


def write_csv(df: DataFrame, folder: str, **options: str) -> int:
    """Write one CSV file per task into the new `folder`, and return the number of records.

    Nulls and empty strings are both written as empty fields.
    """
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write
    defaults = STANDARD_CSV_OPTIONS | {
        "header": "true",
        "emptyValue": "",
        "lineSep": "\n",
    }
    writer.options(**defaults | options).csv(folder)
    return observation.get["rows"]


class CsvExport:
    """A CSV export in a fixed folder, written in parallel as `part-00000.csv` and so on.

    New part files overwrite old ones of the same name, and surplus old files are truncated to
    their header. The `_STATUS` marker reads 'complete' except while the files are being swapped.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        """Return whether the folder contains a complete export."""
        return (
            self._folder.has("_STATUS")
            and self._folder.read_text("_STATUS") == "complete"
        )

    def files(self) -> list[str]:
        """Return the paths of the export's part files."""
        if not self.exists():
            raise InputError(f"there is no complete CSV export at {self.path}")
        return [f"{self.path}/{name}" for name in self._part_names()]

    def read(self) -> DataFrame:
        """Read the exported rows."""
        return read_csv(self.spark, self.files(), self.schema).drop(
            CORRUPT_RECORD_COLUMN
        )

    def replace(self, df: DataFrame) -> bool:
        """Overwrite the export. If `df` is empty, keep the previous export and return False."""
        staging_name = f"_staging-{uuid.uuid4().hex}"
        staging_folder = Folder(self.spark, f"{self.path}/{staging_name}")
        try:
            df = conform_to_schema(df, self.schema, f"the data for {self.path}")
            if not write_csv(df, staging_folder.path, extension="new"):
                return False
            staged_files = _list_part_files(staging_folder)
            self._folder.replace_file("_STATUS", b"changing")
            for name in self._part_names()[len(staged_files) :]:
                self._folder.replace_file(name, _encode_header(self.schema))
            for index, staged_file in enumerate(staged_files):
                self._folder.move_into_place(
                    f"{staging_name}/{staged_file}", f"part-{index:05d}.csv"
                )
            self._folder.replace_file("_STATUS", b"complete")
            return True
        finally:
            staging_folder.remove()

    def _part_names(self) -> list[str]:
        names = [
            name for name in self._folder.names("part-*.csv") if name[5:-4].isdigit()
        ]
        return sorted(names, key=len)


def write_csv_file(df: DataFrame, folder: str, name: str) -> bool:
    """Atomically write `df` to the single CSV file `name` in `folder`, preserving row order.

    Tasks sort and format the records; the part files are then concatenated as a byte stream. If
    `df` is empty, leave the file unchanged and return False.
    """
    spark = df.sparkSession
    if "/" in name or Folder(spark, f"{folder}/{name}").is_folder():
        raise InputError(f"{name!r} is not the name of a file in {folder}")
    staging_folder = Folder(spark, new_scratch_path(spark, "records"))
    try:
        if not write_csv(df, staging_folder.path, header="false"):
            return False
        part_paths = [
            f"{staging_folder.path}/{part}" for part in _list_part_files(staging_folder)
        ]
        Folder(spark, folder).replace_file(name, _encode_header(df.schema), part_paths)
        return True
    finally:
        staging_folder.remove()


def _parse_field(text: Column, column: StructField) -> Column:
    value = text.try_cast(column.dataType)
    if not isinstance(column.dataType, NumericType):
        return value
    pattern = (
        INTEGER_PATTERN
        if isinstance(column.dataType, IntegralType)
        else DECIMAL_PATTERN
    )
    return F.when(text.rlike(pattern) & is_finite(value), value)


def _encode_header(schema: StructType) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(schema.names)
    return buffer.getvalue().encode()


def _list_part_files(folder: Folder) -> list[str]:
    return sorted(folder.names("part-*"), key=len)
