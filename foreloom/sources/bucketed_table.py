"""A hash-bucketed Parquet table where an update reads and writes only the affected buckets."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foreloom.functions.frames import with_columns
from foreloom.scaling.sizing import ConfigurableLimit
from foreloom.sources.folders import Folder, publishing

BUCKET_ROWS = ConfigurableLimit("spark.foreloom.bucketRows", 1_000_000)

_MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class BucketedTable:
    """A versioned table laid out as ``revision=N/bucket=B``, with an index of bucket locations per revision.

    Rewriting a revision overwrites it, so replaying a streaming batch is idempotent. A bucket is
    compacted after ``max_appends`` appends.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_appends: int = 20

    def create(self, rows: DataFrame) -> None:
        """Write revision 0, choosing the number of buckets from the row count."""
        n_buckets = min(
            max(math.ceil(rows.count() / BUCKET_ROWS.of(rows)), 1), _MAX_BUCKETS
        )
        self._write(
            rows,
            0,
            {
                "schema": rows.schema.jsonValue(),
                "revisions": [[] for _ in range(n_buckets)],
            },
        )

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in ``rows`` hash to."""
        return [
            row[0]
            for row in rows.selectExpr(self._bucket(self._index(0)))
            .distinct()
            .collect()
        ]

    def read(self, buckets: Sequence[int], revision: int | None = None) -> DataFrame:
        """Read the given buckets as of ``revision``, which defaults to the latest."""
        if revision is None:
            names = Folder(self.spark, self.path).names()
            revision = max(
                int(name.removeprefix("revision="))
                for name in names
                if name.startswith("revision=")
            )
        index = self._index(revision)
        paths = [
            f"{self.path}/revision={n}/bucket={bucket}"
            for bucket in buckets
            for n in index["revisions"][bucket]
        ]
        return self.spark.read.schema(StructType.fromJson(index["schema"])).parquet(
            *paths
        )

    def replace(self, rows: DataFrame, buckets: Sequence[int], revision: int) -> None:
        """Overwrite the given buckets with ``rows``, appending any rows that hash to other buckets."""
        index = self._index(revision - 1)
        for bucket in buckets:
            index["revisions"][bucket] = []
        self._write(rows, revision, index)

    def append(self, rows: DataFrame, revision: int) -> None:
        """Append rows to their buckets and compact any fragmented buckets."""
        revisions_by_bucket = self._index(revision - 1)["revisions"]
        fragmented_buckets = [
            bucket
            for bucket, revisions in enumerate(revisions_by_bucket)
            if len(revisions) > self.max_appends
        ]
        self.replace(
            (
                rows.unionByName(self.read(fragmented_buckets, revision - 1))
                if fragmented_buckets
                else rows
            ),
            fragmented_buckets,
            revision,
        )

    def _bucket(self, index: dict) -> str:
        return f"pmod(xxhash64({', '.join(self.keys)}), {len(index['revisions'])})"

    def _index(self, revision: int) -> dict:
        return json.loads(
            Folder(
                self.spark, f"{self.path}/revision={revision}/_index.json"
            ).read_file()
        )

    def _write(self, rows: DataFrame, revision: int, index: dict) -> None:
        bucketed_df = with_columns(rows, {"bucket": self._bucket(index)})
        if len(index["revisions"]) > 1:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        with publishing(self.spark, f"{self.path}/revision={revision}") as staging_path:
            bucketed_df.write.partitionBy("bucket").parquet(staging_path)
            for name in Folder(self.spark, staging_path).names():
                if name.startswith("bucket="):
                    index["revisions"][int(name.removeprefix("bucket="))].append(
                        revision
                    )
            Folder(self.spark, f"{staging_path}/_index.json").write_file(
                json.dumps(index).encode()
            )
