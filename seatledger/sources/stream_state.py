"""Streaming state tables whose write cost scales with micro-batch size, not table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatledger.operators.lookups import lookup
from seatledger.operators.selection import last_per_key
from seatledger.sources.folders import Folder
from seatledger.sources.tables import RETAINED_VERSIONS, Batch, Folders, StoredTable

ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 2**16


class KeyedTable:
    """A merge-on-read table with one current row per key, for frequent small upserts.

    An upsert appends its rows without reading existing ones. Reads return the latest row per key
    or, with `summed`, the sum of its rows. Compaction applies the same merge to recent upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        summed: bool = False,
        kept_versions: int = RETAINED_VERSIONS,
    ) -> None:
        self.keys = keys
        self.summed = summed
        self.changes = StoredTable(spark, path, kept_versions=kept_versions)

    def exists(self) -> bool:
        """Return whether any upsert has completed."""
        return self.changes.exists()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combine(self.changes.read()).drop("_change")

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Upsert `rows`, which must be unique per key, unless `batch` has already been applied."""
        self.changes.append(
            rows.withColumn("_change", F.lit(self.changes.version())), batch
        )
        self.changes.compact(self._combine)

    def _combine(self, changes: DataFrame) -> DataFrame:
        if not self.summed:
            return last_per_key(changes, self.keys, ["_change"])
        sums = [
            F.sum(name).alias(name)
            for name in changes.drop(*self.keys, "_change").columns
        ]
        return changes.groupBy(*self.keys).agg(*sums, F.max("_change").alias("_change"))


class HistoryTable(StoredTable):
    """An append-only table that supports lookups by `keys` without a full scan.

    Each folder is hash-partitioned by the keys, with a bucket count that grows with its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        kept_versions: int = RETAINED_VERSIONS,
    ) -> None:
        super().__init__(spark, path, kept_versions=kept_versions)
        self.keys = keys

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Return stored rows whose non-null keys occur in `rows`, scanning only their buckets."""
        version = self._existing()
        lookup_keys = rows.select(*self.keys).distinct()
        max_buckets = max(map(int, version.folders.values()))
        bucket_ids = (
            lookup_keys.select(self._bucket(max_buckets)).distinct().collect()
            if max_buckets > 1
            else [(0,)]
        )
        paths = []
        for folder, num_buckets in version.folders.items():
            partition_names = {
                f"bucket={bucket % int(num_buckets)}" for (bucket,) in bucket_ids
            }
            data_folder = Folder(self.spark, f"{self.path}/data/{folder}")
            paths += [
                f"{folder}/{name}" for name in partition_names if data_folder.has(name)
            ]
        return lookup(self._read(version, paths), lookup_keys, self.keys, "left_semi")

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(*[F.col(key).cast("string") for key in self.keys]), num_buckets
        )

    def _load(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _save(self, rows: DataFrame, folder: str) -> Folders:
        # Use powers of two so a key's bucket in the largest folder determines it in all others.
        num_buckets = min(
            2 ** (rows.count() // ROWS_PER_BUCKET).bit_length(), MAX_BUCKETS
        )
        bucketed_df = rows.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(f"{self.path}/data/{folder}")
        return {folder: str(num_buckets)}
