"""A Parquet table that supports upserts by key, at a cost proportional to the change rather than the table size."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foreloom.functions.frames import aggregate, select_columns
from foreloom.sources.folders import Folder, publishing
from foreloom.sources.tables import store_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a base snapshot plus numbered deltas, each holding all rows for the keys it changes.

    The layout is ``base=B/revision=N``, where revision B is the snapshot. Rewriting a revision
    overwrites it, so replaying a streaming batch after a restart is idempotent. After
    ``max_revisions`` deltas the table is compacted into a new snapshot to keep reads cheap; older
    ``base`` folders are then no longer read.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_revisions: int = 20

    def exists(self) -> bool:
        """Return whether any revision has been written."""
        return bool(self._revisions())

    def replace(self, rows: DataFrame, revision: int | None = None) -> None:
        """Overwrite the table by writing ``rows`` as a new base snapshot."""
        revision = self._next_revision() if revision is None else revision
        with publishing(self.spark, f"{self.path}/base={revision}") as staging_path:
            rows.write.parquet(f"{staging_path}/revision={revision}")

    def merge(self, rows: DataFrame, revision: int | None = None) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same keys, and return the new rows read back from storage."""
        revision = self._next_revision() if revision is None else revision
        prior_revisions = self._revisions(before=revision)
        if not prior_revisions:
            self.replace(rows, revision)
            return self.read(before=revision + 1)
        written_df = store_table(
            rows, f"{self.path}/base={prior_revisions[0]}/revision={revision}"
        )
        if len(prior_revisions) >= self.max_revisions:
            self.replace(self.read(before=revision + 1), revision)
            logger.info(
                "Folders of %s before base=%s are no longer read",
                self.path,
                prior_revisions[0],
            )
        return written_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest state of the table, or its state prior to revision ``before``."""
        revisions = self._revisions(before)
        if not revisions:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        base_path = f"{self.path}/base={revisions[0]}"
        snapshot_path, *delta_paths = [
            f"{base_path}/revision={revision}" for revision in revisions
        ]
        snapshot_df = self.spark.read.parquet(snapshot_path)
        if not delta_paths:
            return snapshot_df
        deltas_df = (
            self.spark.read.schema(snapshot_df.schema)
            .option("basePath", base_path)
            .parquet(*delta_paths)
        )
        unchanged_df = snapshot_df.join(
            deltas_df.select(*self.keys).distinct(), list(self.keys), "left_anti"
        )
        if len(delta_paths) > 1:
            latest_revisions_df = aggregate(
                deltas_df, self.keys, {"revision": "max(revision)"}
            )
            deltas_df = deltas_df.join(
                latest_revisions_df, latest_revisions_df.columns, "left_semi"
            )
        return select_columns(
            unchanged_df.unionByName(deltas_df.drop("revision")), snapshot_df.columns
        )

    def _next_revision(self) -> int:
        return max(self._revisions(), default=-1) + 1

    def _revisions(self, before: int | None = None) -> list[int]:
        """Return the revision numbers of the latest base snapshot and its deltas."""
        base_revisions = self._numbers(self.path, "base=", before)
        return (
            self._numbers(f"{self.path}/base={base_revisions[-1]}", "revision=", before)
            if base_revisions
            else []
        )

    def _numbers(self, folder: str, prefix: str, before: int | None) -> list[int]:
        names = Folder(self.spark, folder).names()
        revisions = (
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
        return sorted(
            revision for revision in revisions if before is None or revision < before
        )
