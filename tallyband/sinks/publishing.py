"""Publish a result as an immutable version and as the `latest` copy.

    <output>/versions/v_20260101_000000/    one immutable Parquet table per save
    <output>/latest/                        overwritten on every publish

A copy is committed only once its `_COMPLETE` marker exists, which is written last. A new `latest` copy is
fully written to a staging directory before it replaces the previous one.
"""

import hashlib
import json
import logging
import re
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import count

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyband.sinks.tables import staged_overwrite
from tallyband.storage import Location, open_file_system, write_file

logger = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"
STARTED_MARKER = "_STARTED"

_VERSION_NAME_PATTERN = re.compile(r"(v_\d{8}_\d{6})(?:_(\d{6}))?")

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def _copy_folder(source: Location, target: Location) -> None:
    """Copy a folder on the executors, splitting its files across tasks. The source must not change during the copy."""
    num_tasks = (
        min(source.count_files(), source.spark.sparkContext.defaultParallelism) or 1
    )
    source_uri = source.qualified()
    target_uri = target.qualified()

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(source_uri)
        paths = sorted(
            entry.path
            for entry in fs.get_file_info(FileSelector(root, recursive=True))
            if entry.is_file
        )
        for batch in batches:
            for path in paths[batch["id"][0].as_py() :: num_tasks]:
                with fs.open_input_stream(path, compression=None) as stream:
                    write_file(target_uri, path[len(root) + 1 :], stream.readall())
            yield batch

    source.spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        copy_files, "id bigint"
    ).collect()


class Publisher:
    """Manage the published versions and the `latest` copy of a result.

    The optional `attach` callback receives the DataFrame and folder path of each new copy before it is marked
    complete. Use it to write folders of additional exports, such as workbooks, alongside the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        clock: Clock = utc_now,
        attach: Callable[[DataFrame, str], None] | None = None,
    ):
        self.clock = clock
        self.attach = attach
        self.output = Location(spark, output)
        self.versions_folder = self.output / "versions"
        self.latest_folder = self.output / "latest"

    def publish(self, df: DataFrame, *, tag: str | None = None) -> str:
        """Save a version, then copy it to `latest`, so that `df` is computed once and both copies match.

        Passing a `tag`, such as a run name, makes the call idempotent: a retry reuses the tag's complete version.
        """
        version = (tag and self.tagged_version(tag)) or self.save_version(df, tag=tag)
        self.recover()
        return version

    def begin_version(self) -> str:
        """Reserve the next version name. Names sort in save order, even within a second or if the clock moves back."""
        base_name, start_seq = (
            self.clock().astimezone(timezone.utc).strftime("v_%Y%m%d_%H%M%S"),
            0,
        )
        reserved_names = self._reserved_names()
        if reserved_names and reserved_names[-1] >= base_name:
            base_name, suffix = _VERSION_NAME_PATTERN.fullmatch(
                reserved_names[-1]
            ).groups()
            start_seq = int(suffix or 0) + 1
        candidates = (
            f"{base_name}_{seq:06d}" if seq else base_name for seq in count(start_seq)
        )
        return next(
            name
            for name in candidates
            if (self.versions_folder / name / STARTED_MARKER).claim()
        )

    def save_version(self, df: DataFrame, *, tag: str | None = None) -> str:
        """Write `df` as a new version and return its name. Earlier versions and `latest` are unchanged."""
        version = self.begin_version()
        if tag:
            (self._attempts(tag) / version).claim()
        folder = self.versions_folder / version
        self._complete(
            folder,
            df.schema,
            version=version,
            attached=self._render(folder.store(df), folder),
        )
        logger.info("Published %s", folder.path)
        return version

    def save_latest(self, df: DataFrame, *, version: str | None = None) -> None:
        """Overwrite `latest` with `df`, which may itself be derived from `latest`.

        Pass `version` if `df` matches a saved version. It is recorded in the completion marker, and its attachments
        are copied instead of regenerated.
        """
        with staged_overwrite(self.output, self.latest_folder.name) as staging_dir:
            staged_df = staging_dir.store(df)
            if version:
                for attachment in self._marker(self.versions_folder / version).get(
                    "attached", []
                ):
                    _copy_folder(
                        self.versions_folder / version / attachment,
                        staging_dir / attachment,
                    )
            else:
                self._render(staged_df, staging_dir)
            self._complete(staging_dir, df.schema, version=version)
        logger.info("Published %s", self.latest_folder.path)

    def recover(self) -> bool:
        """Rebuild `latest` from the newest complete version and its attachments if needed. Return True if rebuilt."""
        newest_version = self.newest_version()
        if (
            newest_version is None
            or self._marker(self.latest_folder).get("version") == newest_version
        ):
            return False
        self.save_latest(self.read_version(newest_version), version=newest_version)
        return True

    def versions(self) -> list[str]:
        """Return the names of the complete versions, oldest first."""
        return list(self._complete_among(self._reserved_names()))

    def newest_version(self) -> str | None:
        return next(self._complete_among(self._reserved_names()[::-1]), None)

    def tagged_version(self, tag: str) -> str | None:
        """Return the name of the complete version saved under `tag`, or None if there is none."""
        return next(self._complete_among(self._attempts(tag).children()), None)

    def read_version(self, name: str) -> DataFrame:
        """Read a version. Raise FileNotFoundError if it is missing or incomplete."""
        return self._read(self.versions_folder / name)

    def has_latest(self) -> bool:
        return (self.latest_folder / COMPLETE_MARKER).exists()

    def read_latest(self) -> DataFrame:
        """Read `latest`, falling back to the newest complete version if an interrupted swap left it missing."""
        fallback_version = None if self.has_latest() else self.newest_version()
        return (
            self.read_version(fallback_version)
            if fallback_version
            else self._read(self.latest_folder)
        )

    def _reserved_names(self) -> list[str]:
        return [
            name
            for name in self.versions_folder.children()
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def _complete_among(self, names: list[str]) -> Iterator[str]:
        return (
            name
            for name in names
            if (self.versions_folder / name / COMPLETE_MARKER).exists()
        )

    def _attempts(self, tag: str) -> Location:
        return self.output / "_tags" / hashlib.sha256(tag.encode()).hexdigest()

    def _render(self, df: DataFrame, folder: Location) -> list[str]:
        """Run the `attach` callback, if set, and return the names of the entries it added to `folder`."""
        if not self.attach:
            return []
        existing_names = set(folder.children())
        self.attach(df, folder.path)
        return sorted(set(folder.children()) - existing_names)

    def _complete(
        self, folder: Location, schema: StructType, **metadata: object
    ) -> None:
        (folder / COMPLETE_MARKER).create_text(
            json.dumps({**metadata, "schema": schema.jsonValue()})
        )

    def _marker(self, folder: Location) -> dict:
        marker = folder / COMPLETE_MARKER
        return json.loads(marker.read_text()) if marker.exists() else {}

    def _read(self, folder: Location) -> DataFrame:
        metadata = self._marker(folder)
        if not metadata:
            raise FileNotFoundError(f"{folder.path} holds no complete copy")
        return folder.read_parquet(StructType.fromJson(metadata["schema"]))
