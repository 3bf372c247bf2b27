"""A keyed, merge-on-read Parquet table that applies each named load exactly once.

Each load is reduced to one row per key and written as a separate part, so write cost depends on the load size rather
than the table size. Readers merge the parts, and `compact` rewrites them as one. Each operation writes its data, then
a small commit file listing the parts and applied loads. Until that commit exists, readers see the previous snapshot.
"""

import json
import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyband.functions.names import col, cols
from tallyband.storage import Location, remove_owned_folder, stage_table, staging_scope

logger = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 5_000_000


class MergedTable:
    """A keyed Parquet table that supports idempotent upserts.

    `combine` reduces a DataFrame to one row per key, e.g. by summing, and must accept its own output as input.
    The combined rows are cast to `schema` before they are written, regardless of the load's column types.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.keys = keys
        self.combine = combine
        self._data = Location(spark, path) / "data"
        self._commits = Location(spark, path) / "commits"

    def applied_loads(self) -> list[str]:
        """Return the names of the applied loads, in commit order."""
        return self._last_commit()["loads"]

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._rows(self._last_commit())

    def merge(self, load_name: str, df: DataFrame) -> bool:
        """Upsert `df` by key. If the load was already applied, do nothing and return False.

        If two operations run concurrently, the second to commit fails and can be retried.
        """
        commit = self._last_commit()
        if load_name in commit["loads"]:
            logger.info("Skipping load %r, which was applied before", load_name)
            return False
        part_dir = self._data.make_own_folder()
        self._combined(df).write.mode("append").parquet(part_dir.path)
        self._commit_after(
            commit,
            loads=[*commit["loads"], load_name],
            parts=[*commit["parts"], part_dir.name],
        )
        logger.info("Applied load %r as part %d", load_name, len(commit["parts"]) + 1)
        return True

    def compact(self, rows_per_file: int = MAX_ROWS_PER_FILE) -> list[str]:
        """Rewrite the table as a single part, range-partitioned by key, without changing its contents.

        Delete superseded parts written by this run. Return the paths of those written by other runs, so that their
        owner can delete them once they have no active readers.
        """
        if rows_per_file < 1:
            raise ValueError("A file must hold at least one row")
        commit = self._last_commit()
        with staging_scope():
            df = stage_table(self._rows(commit))
            part_dir = self._data.make_own_folder()
            num_files = math.ceil(df.count() / rows_per_file)
            if num_files:
                sorted_df = df.repartitionByRange(
                    num_files, *cols(self.keys)
                ).sortWithinPartitions(*cols(self.keys))
                sorted_df.write.mode("append").option(
                    "maxRecordsPerFile", rows_per_file
                ).parquet(part_dir.path)
        self._commit_after(commit, parts=[part_dir.name])
        return [
            (self._data / name).path
            for name in commit["parts"]
            if not remove_owned_folder(name, self._data)
        ]

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df).select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _rows(self, commit: dict) -> DataFrame:
        if not commit["parts"]:
            raise FileNotFoundError(
                f"No load has been committed in {self._commits.path}"
            )
        df = self.spark.read.schema(self.schema).parquet(
            *((self._data / name).path for name in commit["parts"])
        )
        return self._combined(df) if len(commit["parts"]) > 1 else df

    def _last_commit(self) -> dict:
        files = [name for name in self._commits.children() if name.endswith(".json")]
        return (
            json.loads((self._commits / files[-1]).read_text())
            if files
            else {"number": 0, "loads": [], "parts": []}
        )

    def _commit_after(self, commit: dict, **changes: list[str]) -> None:
        commit_no = commit["number"] + 1
        (self._commits / f"{commit_no:010d}.json").create_text(
            json.dumps({**commit, **changes, "number": commit_no})
        )
