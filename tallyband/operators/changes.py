"""Deduplication to the latest record per key, and change detection between table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from tallyband.functions.missing import nan_to_null
from tallyband.functions.names import col, cols
from tallyband.operators.joins import join_balanced


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by `order_by` (nulls sort first). Columns in `sums` are summed per key instead.

    Uses an aggregation rather than a window, so each input partition shuffles only one row per key.
    """
    struct_cols = [
        *order_by,
        *(name for name in df.columns if name not in {*keys, *order_by, *sums}),
    ]
    latest = df.groupBy(*cols(keys)).agg(
        F.max(struct(*cols(struct_cols))).alias("_latest"),
        *(F.sum(col(name)).alias(name) for name in sums),
    )
    return latest.select(*cols(keys), "_latest.*", *cols(sums)).select(cols(df.columns))


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys that were 'added', 'removed' or 'changed', with the `old_` and `new_` values of `columns`.

    Both inputs must have one row per key.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *cols(keys),
            struct(*(nan_to_null(df, name).alias(name) for name in columns)).alias(
                f"_{side}"
            ),
        )

    before, after = F.col("_old"), F.col("_new")
    changes = join_balanced(
        pack_values(old_df, "old"), pack_values(new_df, "new"), keys, "outer"
    ).filter(~before.eqNullSafe(after))
    return changes.select(
        *cols(keys),
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        *(
            F.col(f"_{side}")[name].alias(f"{side}_{name}")
            for name in columns
            for side in ("old", "new")
        ),
    )
