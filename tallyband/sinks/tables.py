"""Staged overwrites of Parquet tables and partitions. Every overwrite in the library goes through this module.

New data is fully written to a staging directory and then swapped in, so the existing table stays readable during the
write and a failed write changes nothing. A run deletes only its own output. Data from earlier runs is backed up under
`_replaced` in the output folder.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from tallyband.storage import Location, remove_owned_folder

REGISTRY_DIR = "_tables"
BACKUP_DIR = "_replaced"


def _validate_table_name(name: str) -> str:
    if not name.isidentifier():
        raise ValueError(
            f"A table is named by letters, digits and underscores, not by {name!r}"
        )
    return name


def _register_table(output: Location, name: str) -> None:
    """Register the table on first use. Raise FileExistsError if its folder is unregistered and not empty."""
    table_dir = output / name
    marker = output / REGISTRY_DIR / name
    if not marker.exists():
        if table_dir.children():
            raise FileExistsError(
                f"{table_dir.path} holds data that this library did not write"
            )
        marker.claim()


def _partition_path(name: str, column: str, value: int | date) -> str:
    if not str(value).replace("-", "").isdigit():
        raise ValueError(
            f"A partition is named by a whole number or a date, not by {value!r}"
        )
    return f"{_validate_table_name(name)}/{column}={value}"


def _commit_staged(staging_dir: Location, output: Location, path: str) -> None:
    """Replace `path` with the staged data, rolling back to the previous data if the move fails."""
    target = output / path
    run_marker = f"_RUN_{output.spark.sparkContext.applicationId}"
    (staging_dir / run_marker).claim()
    if not target.exists():
        staging_dir.move_to(target)
        return
    owned_by_current_run = (target / run_marker).exists()
    backup_root = (
        output.make_own_folder() if owned_by_current_run else output / BACKUP_DIR / path
    )
    backup = backup_root / uuid.uuid4().hex
    target.move_to(backup)
    try:
        staging_dir.move_to(target)
    except BaseException:
        backup.move_to(target)
        raise
    if owned_by_current_run:
        remove_owned_folder(backup_root.name, output)


@contextmanager
def staged_overwrite(output: Location, path: str) -> Iterator[Location]:
    """Yield a staging directory for a table or partition, and swap it in for `path` if the block succeeds."""
    _register_table(output, path.partition("/")[0])
    with output.workspace() as workspace:
        yield workspace / "draft"
        _commit_staged(workspace / "draft", output, path)


def replace_table(
    df: DataFrame, output: str, name: str, *, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table `name` in the output folder with `df`, and read it back."""
    root = Location(df.sparkSession, output)
    with staged_overwrite(root, _validate_table_name(name)) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(staging_dir.path)
    return (root / name).read_parquet(df.schema)


def replace_partition(
    df: DataFrame, output: str, name: str, column: str, value: int | date
) -> DataFrame:
    """Overwrite the partition `column=value` with `df`, even if `df` is empty, and read that partition back."""
    root = Location(df.sparkSession, output)
    path = _partition_path(name, column, value)
    partition_df = df.drop(column)
    with staged_overwrite(root, path) as staging_dir:
        partition_df.write.parquet(staging_dir.path)
    return (root / path).read_parquet(partition_df.schema)


def replace_partitions(df: DataFrame, output: str, name: str, column: str) -> DataFrame:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite), and read the full table back."""
    root = Location(df.sparkSession, output)
    _register_table(root, _validate_table_name(name))
    with root.workspace() as staging_dir:
        df.write.mode("append").partitionBy(column).parquet(staging_dir.path)
        for partition in staging_dir.children():
            if partition.startswith(f"{column}="):
                _commit_staged(staging_dir / partition, root, f"{name}/{partition}")
    return (root / name).make_folder().read_parquet(df.schema)


def extract_partition(
    source_dir: Location, partition: str, staging_dir: Location, like: DataFrame
) -> None:
    """Move one partition of a newly written table to `staging_dir`, so that one write can populate two tables.

    If the partition has no rows, stage an empty table with the schema of `like`.
    """
    if (source_dir / partition).exists():
        (source_dir / partition).move_to(staging_dir)
    else:
        staging_dir.store(like.limit(0))
