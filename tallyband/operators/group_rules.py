"""User-defined aggregations. The execution strategy depends on the rule type, never on group size.

Each rule produces one value of SQL type `returns` per group. `SortedRule` and `MergeRule` distribute every group
across the cluster. `SeriesRule` explicitly opts in to loading each group into a single task.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, pandas_udf, struct, xxhash64

from tallyband.functions.names import col, cols
from tallyband.operators.ranks import RankRule, aggregate_ranked


class GroupRule(ABC):
    @abstractmethod
    def reduce(
        self,
        df: DataFrame,
        keys: Sequence[str],
        column: str,
        output_col: str,
        order_by: str | None,
    ) -> DataFrame:
        """Aggregate `column` into `output_col`, returning one row per group, including groups with a missing key."""


@dataclass(frozen=True)
class SortedRule(GroupRule):
    """An aggregation over a group's sorted values. `function` builds the aggregate expression from a `RankedValue`."""

    function: RankRule
    returns: str

    def reduce(
        self,
        df: DataFrame,
        keys: Sequence[str],
        column: str,
        output_col: str,
        order_by: str | None,
    ) -> DataFrame:
        aggregated = aggregate_ranked(
            df, keys, column, {output_col: self.function}, keep_missing_keys=True
        )
        return aggregated.withColumn(output_col, col(output_col).cast(self.returns))


@dataclass(frozen=True)
class MergeRule(GroupRule):
    """An aggregation defined by three Python functions, with `partial` and `merge` applied before the shuffle.

    `partial` builds a state from a Series holding a subset of a group's values, including missing ones. `merge`
    combines two states and must be order-independent. `finish` converts the group's final state into the result.
    """

    partial: Callable[[pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    returns: str

    def _states(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one state per group per task. Input is sorted by group, so only a batch's last group can carry over."""
        pending_id = None
        pending_state = None
        pending_row = None
        for batch in batches:
            groups = (
                batch["value"]
                .to_pandas()
                .groupby(batch["label"].to_pandas(), sort=False)
            )
            group_ids, offsets, states = map(
                list,
                zip(
                    *(
                        (gid, group.index[0], self.partial(group))
                        for gid, group in groups
                    )
                ),
            )
            if group_ids[0] == pending_id:
                states[0] = self.merge(pending_state, states[0])
            elif pending_row is not None:
                yield pending_row
            rows = pa.record_batch(
                {
                    "key": batch["key"].take(offsets),
                    "state": list(map(cloudpickle.dumps, states)),
                }
            )
            pending_id = group_ids[-1]
            pending_state = states[-1]
            pending_row = rows[-1:]
            yield rows[:-1]
        if pending_row is not None:
            yield pending_row

    def reduce(
        self,
        df: DataFrame,
        keys: Sequence[str],
        column: str,
        output_col: str,
        order_by: str | None,
    ) -> DataFrame:
        def finalize_states(states: pd.Series) -> Any:
            return self.finish(reduce(self.merge, map(cloudpickle.loads, states)))

        # A string ID lets Python compare keys of any type. The hash distinguishes keys that cast to the same string.
        key = struct(*cols(keys))
        group_id = concat(xxhash64(*cols(keys)).cast("string"), key.cast("string"))
        keyed_df = df.select(
            key.alias("key"), group_id.alias("label"), col(column).alias("value")
        )
        schema = keyed_df.select("key", lit(None).cast("binary").alias("state")).schema
        states = keyed_df.sortWithinPartitions("label").mapInArrow(self._states, schema)
        aggregated = states.groupBy("key").agg(
            pandas_udf(finalize_states, self.returns)("state").alias("value")
        )
        return aggregated.select("key.*", F.col("value").alias(output_col))


@dataclass(frozen=True)
class SeriesRule(GroupRule):
    """An aggregation that applies any Python function to a Series of a group's values, including missing ones.

    Each group must fit in a single task's memory. With `order_by`, the Series is indexed and sorted by that column.
    """

    function: Callable[[pd.Series], Any]
    returns: str

    def reduce(
        self,
        df: DataFrame,
        keys: Sequence[str],
        column: str,
        output_col: str,
        order_by: str | None,
    ) -> DataFrame:
        def apply_unordered(values: pd.Series) -> Any:
            return self.function(values)

        def apply_ordered(values: pd.Series, sort_key: pd.Series) -> Any:
            return self.function(values.set_axis(sort_key).sort_index())

        if order_by:
            agg_expr = pandas_udf(apply_ordered, self.returns)(
                col(column), col(order_by)
            )
        else:
            agg_expr = pandas_udf(apply_unordered, self.returns)(col(column))
        return df.groupBy(*cols(keys)).agg(agg_expr.alias(output_col))
