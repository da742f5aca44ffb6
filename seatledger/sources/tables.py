"""Versioned Parquet tables with atomic commits, so an interrupted job leaves no partial write.

Overwriting a Parquet folder deletes the old rows before the new ones are committed, and cannot read
from the folder it writes. Instead, every write creates a new folder under `data/`, then commits a
small numbered manifest under `versions/` that lists the table's current folders. Readers use the
highest-numbered manifest. Each table supports one writer at a time.

A run deletes its own files once they are superseded, so a stream's storage stays bounded. It never
deletes files from other runs; `unused_paths` lists those for the storage retention policy.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from seatledger.errors import ConcurrentWriteError, InputError
from seatledger.schemas import conform_to_schema, no_rows, quoted
from seatledger.sources.folders import Folder

# Maps each data folder to the year of its rows, or to None if it has no year partition value.
Folders = dict[str, str | None]

MAX_FOLDERS = 32

# Number of recent versions that stay readable, for readers that started before the last commit.
RETAINED_VERSIONS = 3

# Per table, the undeleted paths written by this run, each with the last version that referenced it.
_own_paths: defaultdict[str, dict[str, int]] = defaultdict(dict)


class Batch(NamedTuple):
    """Identifies a batch for idempotent writes. Batch numbers must increase within a source.

    `origin` identifies what assigns the numbers, such as a stream's checkpoint.
    """

    source: str
    number: int = 0
    origin: str | None = None


@dataclass(frozen=True)
class TableVersion:
    """Table metadata as of one commit. Version 0 is a table that does not exist yet."""

    number: int = 0
    schema: dict | None = None
    folders: Folders = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    origins: dict[str, str] = field(default_factory=dict)
    view: str | None = None

    def holds(self, batch: Batch | None) -> bool:
        """Return whether `batch` is already committed.

        Raises InputError if its origin has changed, since the batch numbers are not comparable.
        """
        if batch is None:
            return False
        if self.origins.get(batch.source, batch.origin) != batch.origin:
            raise InputError(
                f"the table holds batches of {batch.source} from another checkpoint; "
                "restore that checkpoint, or start with a new output folder"
            )
        return self.batches.get(batch.source, -1) >= batch.number


class StoredTable:
    """A versioned Parquet table at `path`. Rows are cast to `schema` on write, if one is given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ) -> None:
        if kept_versions < 1:
            raise InputError("a table must keep at least its current version")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.kept_versions = kept_versions
        self._versions = Folder(spark, f"{self.path}/versions")

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. It stays readable while among the last `kept_versions`."""
        version = self._existing()
        return self._read(version, list(version.folders))

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with `rows`, unless `batch` is already committed."""
        self._store(self._current(), rows, {}, batch)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append `rows` to the table, unless `batch` is already committed."""
        version = self._current()
        self._store(version, rows, version.folders, batch)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Merge recent folders into one, applying `transform`, once `MAX_FOLDERS` is exceeded.

        A folder is skipped until the newer folders together reach its size. A row is therefore
        rewritten only a logarithmic number of times, and small appends never rewrite a large table.
        """
        version = self._current()
        names = list(version.folders)
        if len(names) > MAX_FOLDERS:
            sizes = [
                Folder(self.spark, f"{self.path}/data/{name}").size() for name in names
            ]
            candidates = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            start = next(candidates, len(names) - 2)
            retained = {name: version.folders[name] for name in names[:start]}
            self._store(
                version, transform(self._read(version, names[start:])), retained
            )

    def serve_as(self, view: str) -> None:
        """Expose the table as the catalog view `view`, which is refreshed on every later commit."""
        version = self._existing()
        if version.view == view:
            self._point_view(version)
        else:
            schema = StructType.fromJson(version.schema)
            self._commit(replace(version, view=view), schema, version.folders)

    def add_column_if_missing(self, name: str, kind: DataType) -> bool:
        """Add a nullable column without rewriting data. Return False if it already exists."""
        version = self._existing()
        schema = StructType.fromJson(version.schema)
        if name.lower() in (existing.lower() for existing in schema.names):
            return False
        self._commit(version, schema.add(name, kind), version.folders)
        return True

    def current_folders(self) -> list[str]:
        """Return the current version's data folders, for readers that do not use this class."""
        return [f"{self.path}/data/{folder}" for folder in self._existing().folders]

    def unused_paths(self) -> list[str]:
        """List paths left by superseded or uncommitted writes, for the storage retention policy."""
        referenced = {folder.partition("/")[0] for folder in self._existing().folders}
        folders = Folder(self.spark, f"{self.path}/data").names("*")
        return [
            *(f"{self.path}/data/{name}" for name in folders if name not in referenced),
            *(
                f"{self.path}/versions/{name}"
                for name in self._versions.names("*.json")[:-1]
            ),
        ]

    def _current(self) -> TableVersion:
        name = self._versions.last_name("*.json")
        return (
            TableVersion(**json.loads(self._versions.read_text(name)))
            if name
            else TableVersion()
        )

    def _existing(self) -> TableVersion:
        version = self._current()
        if version.number == 0:
            raise InputError(f"there is no stored table at {self.path}")
        return version

    def _read(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return no_rows(self.spark, schema)
        return self._load(schema, [f"{self.path}/data/{folder}" for folder in folders])

    def _load(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _save(self, rows: DataFrame, folder: str) -> Folders:
        rows.write.parquet(f"{self.path}/data/{folder}")
        return {folder: None}

    def _store(
        self,
        version: TableVersion,
        rows: DataFrame,
        retained: Folders,
        batch: Batch | None = None,
    ) -> None:
        if version.holds(batch):
            return
        if self.schema is not None:
            rows = conform_to_schema(rows, self.schema, f"the data for {self.path}")
        if retained:
            stored_schema = StructType.fromJson(version.schema)
            unknown_columns = [
                name for name in rows.columns if name not in stored_schema.names
            ]
            if unknown_columns:
                raise InputError(
                    f"{self.path} has no column for {', '.join(unknown_columns)}"
                )
            rows = conform_to_schema(rows, stored_schema, f"the data for {self.path}")
        self._commit(
            version, rows.schema, retained | self._save(rows, uuid.uuid4().hex), batch
        )

    def _commit(
        self,
        previous: TableVersion,
        schema: StructType,
        folders: Folders,
        batch: Batch | None = None,
    ) -> None:
        nullable_schema = StructType(
            [StructField(column.name, column.dataType) for column in schema]
        )
        version = replace(
            previous,
            number=previous.number + 1,
            schema=nullable_schema.jsonValue(),
            folders=folders,
        )
        if batch:
            origins = previous.origins | (
                {batch.source: batch.origin} if batch.origin else {}
            )
            batches = previous.batches | {batch.source: batch.number}
            version = replace(version, batches=batches, origins=origins)
        name = f"{version.number:012d}.json"
        has_newer_version = (self._versions.last_name("*.json") or "") > name
        if has_newer_version or not self._versions.create_text(
            name, json.dumps(asdict(version))
        ):
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")
        if version.view:
            self._point_view(version)
        new_paths = _data_paths(folders) - _data_paths(previous.folders)
        self._retire(version, new_paths | {f"versions/{name}"})

    def _point_view(self, version: TableVersion) -> None:
        def build_select(source_columns: Sequence[str], source: str) -> str:
            expressions = [
                f"CAST({quoted(column.name) if column.name in source_columns else 'NULL'} "
                f"AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
                for column in StructType.fromJson(version.schema)
            ]
            return f"SELECT {', '.join(expressions)} FROM {source}"

        paths = [f"{self.path}/data/{folder}" for folder in version.folders]
        selects = [
            build_select(self.spark.read.parquet(p).columns, f"parquet.{quoted(p)}")
            for p in paths
        ]
        query = " UNION ALL ".join(selects) or build_select([], "range(0)")
        name = ".".join(map(quoted, version.view.split(".")))
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def _retire(self, version: TableVersion, new_paths: set[str]) -> None:
        """Track `new_paths`, and delete this run's paths that no retained version references."""
        owned_paths = _own_paths[self.path]
        in_use = new_paths | (_data_paths(version.folders) & owned_paths.keys())
        owned_paths.update(dict.fromkeys(in_use, version.number))
        for path, last_used in list(owned_paths.items()):
            if last_used <= version.number - self.kept_versions:
                Folder(self.spark, f"{self.path}/{path}").remove()
                del owned_paths[path]


def _data_paths(folders: Folders) -> set[str]:
    return {f"data/{folder.partition('/')[0]}" for folder in folders}


class YearPartitionedTable(StoredTable):
    """A table partitioned by `year`, so that each year can be changed independently."""

    def read_year(self, year: str | None) -> DataFrame:
        """Read one year's partition. None selects the rows without a year."""
        version = self._existing()
        return self._read(
            version,
            [
                name
                for name, folder_year in version.folders.items()
                if folder_year == year
            ],
        )

    def replace_year(self, year: str, rows: DataFrame) -> None:
        """Atomically overwrite the `year` partition with `rows`."""
        version = self._current()
        self._store(
            version,
            rows.withColumn("year", F.lit(year)),
            _folders_excluding_year(version, year),
        )

    def delete_year(self, year: str) -> None:
        """Drop the `year` partition if it exists. Rows without a year are kept."""
        version = self._existing()
        if year in version.folders.values():
            self._commit(
                version,
                StructType.fromJson(version.schema),
                _folders_excluding_year(version, year),
            )

    def backfill_year(self, year: str) -> None:
        """Set `year` on the rows that have none. Only those rows are rewritten."""
        version = self._existing()
        null_year_folders = [
            name for name, folder_year in version.folders.items() if folder_year is None
        ]
        if null_year_folders:
            backfilled = self._read(version, null_year_folders).withColumn(
                "year", F.lit(year)
            )
            self._store(version, backfilled, _folders_excluding_year(version, None))

    def _save(self, rows: DataFrame, folder: str) -> Folders:
        if "year" not in rows.columns:
            return super()._save(rows, folder)
        # Partition by an encoded copy, as partitioning by `year` turns an empty string into null.
        tag = F.coalesce(F.concat(F.lit("x"), F.hex("year")), F.lit("none"))
        path = f"{self.path}/data/{folder}"
        rows.withColumn("year_tag", tag).write.partitionBy("year_tag").parquet(path)
        names = Folder(self.spark, path).names("year_tag=*")
        return {
            f"{folder}/{name}": _decode_year_tag(name.removeprefix("year_tag="))
            for name in names
        }


def _decode_year_tag(tag: str) -> str | None:
    return None if tag == "none" else bytes.fromhex(tag.removeprefix("x")).decode()


def _folders_excluding_year(version: TableVersion, year: str | None) -> Folders:
    return {
        name: folder_year
        for name, folder_year in version.folders.items()
        if folder_year != year
    }
