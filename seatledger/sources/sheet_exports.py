"""CSV exports of workbook tabs, read as ordered rows of cells without headers.

An export is a row of `file_id`, `tab`, `exported_at` and `csv_text`. Row positions are needed to
tell whether a record is above or below the header, and Spark's CSV source does not expose them.
Each file is therefore split by a column expression, which numbers its records deterministically.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as arrow_files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.schemas import (
    SHEET_CELLS,
    SHEET_FILES,
    conform_to_schema,
    require_columns,
)
from seatledger.sources.csv_files import STANDARD_CSV_OPTIONS
from seatledger.sources.folders import Folder

BYTE_ORDER_MARK = "\ufeff"

# A cell is an optional quoted part, then anything up to a comma, LF or CRLF. The quantifiers are
# possessive to avoid backtracking and stack overflows on long cells.
CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"(?!\r?\n|\z){CELL_PATTERN}(?:,{CELL_PATTERN})*+"


def parse_csv_records(text: Column) -> Column:
    """Parse CSV text into an ordered array of structs with fields c0 to c4. Empty cells are null.

    A leading byte order mark and zero-length lines are skipped.
    """
    text_without_bom = F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")
    return F.transform(
        F.regexp_extract_all(text_without_bom, F.lit(RECORD_PATTERN), 0),
        lambda record: F.from_csv(
            record, SHEET_CELLS.simpleString(), STANDARD_CSV_OPTIONS
        ),
    )


def export_grids(exports: DataFrame) -> DataFrame:
    """Explode `csv_text` into rows of cells with a zero-based `row_idx`, keeping other columns."""
    require_columns(exports, "the exports", ["csv_text"])
    other_columns = [name for name in exports.columns if name != "csv_text"]
    records = F.posexplode(parse_csv_records(F.col("csv_text"))).alias(
        "row_idx", "cells"
    )
    row_index = F.col("row_idx").cast("bigint")
    return exports.select(*other_columns, records).select(
        *other_columns, row_index, "cells.*"
    )


def read_downloaded_tabs(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read manually downloaded files, each named `TAB.csv`, as exports.

    A file's modification time is its `exported_at`, and a hash of its path is its `file_id`.
    """
    return _read_csv_files(spark, folder).select(
        F.xxhash64("path").alias("file_id"),
        F.col("stem").alias("tab"),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        "csv_text",
    )


def write_export_folder(exports: DataFrame, folder: str) -> None:
    """Write each export byte for byte as `ID.csv` in the new `folder`, plus a Parquet `index`.

    Spark's writers cannot set file names, so the tasks write through Arrow's file systems. Task
    retries are idempotent, and the index is committed only after all files are written.
    """
    folder_uri = Folder(exports.sparkSession, folder).create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_files.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for file_id, text in zip(
                batch["file_id"].to_pylist(), batch["csv_text"].to_pylist()
            ):
                with fs.open_output_stream(f"{root}/{file_id}.csv") as stream:
                    stream.write(text.encode())
            yield batch.drop_columns(["csv_text"])

    exports = conform_to_schema(exports, SHEET_FILES, "the exports")
    exports.mapInArrow(write_partition, exports.drop("csv_text").schema).write.parquet(
        f"{folder}/index"
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read exports from a folder in the layout produced by `write_export_folder`."""
    files = _read_csv_files(spark, folder).withColumn(
        "file_id", F.col("stem").try_cast("bigint")
    )
    index = spark.read.parquet(f"{folder}/index")
    # Spark skips empty files, so left join from the index to keep them.
    return (
        index.join(files, "file_id", "left")
        .fillna({"csv_text": ""})
        .select(SHEET_FILES.names)
    )


def _read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    stem = F.regexp_extract("path", r"([^/]*)\.csv\z", 1)
    return files.withColumns(
        {"stem": stem, "csv_text": F.col("content").cast("string")}
    )
