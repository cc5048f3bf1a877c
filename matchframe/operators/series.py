"""Skew-tolerant window calculations over ordered groups of any size.

A plain window sends each group to one task. That is the fastest plan for small groups, so it is
used whenever a count has ruled out oversized ones. Otherwise, rows are range partitioned and each
partition receives the state carried over from earlier ones. Both plans return the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.session import MAX_GROUP_ROWS, setting
from matchframe.sources.scratch import checkpoint

SLICE, OPENS = "_slice", "_opens"


def has_oversized_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds the per-task row limit. `df` should be cheap to compute."""
    max_rows = setting(df.sparkSession, MAX_GROUP_ROWS)
    if df.count() <= max_rows:
        return False
    return not df.groupBy(*keys).count().where(F.col("count") > max_rows).isEmpty()


@dataclass(frozen=True)
class SeriesSpec:
    """Defines series as rows grouped by non-null `keys` and totally ordered by `order`.

    `split` can be disabled once `has_oversized_group` has ruled out oversized groups.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = ("game_date", "game_id")
    split: bool = True
    descending: bool = False

    def reversed(self) -> SeriesSpec:
        return replace(self, descending=not self.descending)

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each series."""
        return self.totals_before(df, {name: "1"}).withColumn(
            name, F.expr(f"{name} + 1")
        )

    def totals_before(self, df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
        """Add the sum of each named SQL expression over the series' preceding rows, or 0 if none."""
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = self._window([SLICE] if self.split else [], window_frame)
        local_totals = {
            name: f"coalesce(sum({expr}) {window}, 0)" for name, expr in exprs.items()
        }
        if not self.split:
            return df.selectExpr(
                "*", *[f"{total} AS {name}" for name, total in local_totals.items()]
            )

        sliced_df = self.sliced(df)
        slice_keys = [*self.keys, SLICE]
        slice_window = f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {SLICE} {window_frame})"
        offsets_sql = ", ".join(
            f"sum({name}) {slice_window} AS {name}" for name in exprs
        )
        # At most one series continues into each slice, so the partition count bounds the broadcast.
        offsets_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items()])
            .selectExpr(
                *slice_keys,
                f"struct({offsets_sql}) _carry",
                f"count(1) {slice_window} _later",
            )
            .where("_later > 0")
        )
        return sliced_df.join(F.broadcast(offsets_df), slice_keys, "left").selectExpr(
            *df.columns,
            *[
                f"coalesce(_carry.{name}, 0) + {total} AS {name}"
                for name, total in local_totals.items()
            ],
        )

    def trailing(
        self, df: DataFrame, window_size: int, exprs: Mapping[str, str]
    ) -> DataFrame:
        """Add rolling SQL aggregates over the last `window_size` rows, including the current row.

        In `exprs`, `{window}` is a placeholder for the OVER clause: {"mean": "avg(x) {window}"}.
        """
        window_frame = f"ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW"
        window = self._window(["_block"] if self.split else [], window_frame)
        window_exprs = [
            f"{template.format(window=window)} AS {name}"
            for name, template in exprs.items()
        ]
        if not self.split:
            return df.selectExpr("*", *window_exprs)

        # Replicate the last rows of each block into the next so that its first windows are complete.
        block_size = max(window_size, setting(df.sparkSession, MAX_GROUP_ROWS))
        source_block = f"_position DIV {block_size}"
        last_block = f"(_position + {window_size - 1}) DIV {block_size}"
        return (
            self.numbered(df, "_position")
            .selectExpr(
                "*", f"explode(sequence({source_block}, {last_block})) AS _block"
            )
            .selectExpr("*", *window_exprs)
            .where(f"_block = {source_block}")
            .drop("_position", "_block")
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Range partition the rows and add the partition ID as `SLICE`.

        Range boundaries are sampled, so the result is checkpointed: a task that is retried after
        executor loss must see the same slice IDs.
        """
        partitioned_df = df.repartitionByRange(*self.keys, *self._sort_columns())
        return checkpoint(partitioned_df.withColumn(SLICE, F.spark_partition_id()))

    def by_slice(self) -> SeriesSpec:
        """Return a spec that treats each slice of a series from `sliced` as a separate series."""
        return replace(self, keys=(*self.keys, SLICE), split=False)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Co-locate and sort each series, setting `OPENS` to true on its first row.

        The window guarantees the partitioning. Spark may drop a bare `repartition` as redundant,
        and adaptive query execution may then change the partitioning that made it redundant.
        """
        flagged_df = df.selectExpr("*", f"row_number() {self._window()} = 1 AS {OPENS}")
        return flagged_df.sortWithinPartitions(*self.keys, *self._sort_columns())

    def _sort_columns(self) -> list[Column]:
        direction = F.desc if self.descending else F.asc
        return [direction(name) for name in self.order]

    def _window(self, extra_keys: Sequence[str] = (), window_frame: str = "") -> str:
        order_by = ", ".join(
            f"{name} {'DESC' if self.descending else 'ASC'}" for name in self.order
        )
        return f"OVER (PARTITION BY {', '.join([*self.keys, *extra_keys])} ORDER BY {order_by} {window_frame})"
