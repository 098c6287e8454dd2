"""Running aggregates and medians over ordered groups that may be too large for one task.

A window sends each group to a single task. To handle skew, large groups are range-partitioned
into buckets using sampled boundaries. Windows run per bucket and are then combined with the
aggregates of the preceding buckets. Sampling only balances the load; it never affects results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablemill.frames import null_safe_join, get_task_slots
from tablemill.functions.columns import column, quote_identifier
from tablemill.functions.text_types import LOSSLESS_TIMESTAMP_FORMATS
from tablemill.storage.workspace import materialize

MIN_BUCKET_ROWS = 20_000
MAX_BUCKETS = 20_000
_SAMPLES_PER_BUCKET = 10


@dataclass(frozen=True)
class _RangeBounds:
    """A sorted array literal of ``size`` (group key, sort key) bounds, and the group key hashes."""

    positions: Column
    size: int
    key_hashes: Sequence[int]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and strictly ordered by ``order`` within each group.

    ``cuts`` holds the bucket boundaries, or None if every group is small enough for a plain window.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: _RangeBounds | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        piece_rows: int = MIN_BUCKET_ROWS,
    ) -> "OrderedGroups":
        """Sample bucket boundaries for large groups, up to about ``MAX_BUCKETS`` in total."""
        unbucketed = cls(keys, order_cols)
        row_count = df.count()
        num_buckets = min(
            row_count // piece_rows, 4 * get_task_slots(df.sparkSession), MAX_BUCKETS
        )
        if num_buckets < 2:
            return unbucketed
        positions_df = df.select(unbucketed._position().alias("position"))
        sample_df = positions_df.sample(
            min(1.0, num_buckets * _SAMPLES_PER_BUCKET / row_count), seed=1
        )
        rank = F.row_number().over(
            Window.partitionBy("position.key").orderBy("position.place")
        )
        # Rows with the same sort key are merged before the scan, so duplicates need no boundary.
        ranked_df = (
            sample_df.groupBy("position")
            .count()
            .filter("count = 1")
            .withColumn("rank", rank)
        )
        bounds_df = ranked_df.filter(F.col("rank") % _SAMPLES_PER_BUCKET == 0).agg(
            F.to_json(F.collect_list("position"), LOSSLESS_TIMESTAMP_FORMATS),
            F.count("*"),
            F.collect_set(F.xxhash64("position.key")),
        )
        bounds_json, num_bounds, key_hashes = bounds_df.first()
        if not num_bounds:
            return unbucketed
        bounds_type = ArrayType(positions_df.schema["position"].dataType)
        bounds = F.sort_array(
            F.from_json(F.lit(bounds_json), bounds_type, LOSSLESS_TIMESTAMP_FORMATS)
        )
        return cls(keys, order_cols, _RangeBounds(bounds, num_bounds, key_hashes))

    def scan(
        self,
        df: DataFrame,
        sums: Sequence[str] = (),
        maxima: Sequence[str] = (),
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``<name>_before`` and ``<name>_overall`` for each column in ``sums`` and ``maxima``.

        The former aggregates the group's preceding rows and is null for its first row. The latter
        aggregates the whole group. ``within`` lists additional keys that subdivide the groups.
        """
        keys = [*self.keys, *within]
        agg_funcs = {name: "sum" for name in sums} | {name: "max" for name in maxima}
        if self.cuts is None:
            return _with_window_columns(df, keys, self.order, agg_funcs)

        bucketed_df = self._with_piece(df)
        bucket_totals_df = (
            bucketed_df.filter(self._is_cut())
            .groupBy(*map(column, keys), "piece")
            .agg(
                *(
                    F.expr(f"{func}({name}) AS {name}")
                    for name, func in agg_funcs.items()
                )
            )
        )
        output_cols = [
            f"{name}_{scope}" for name in agg_funcs for scope in ("before", "overall")
        ]
        offsets_df = _with_window_columns(
            bucket_totals_df, keys, ["piece"], agg_funcs
        ).select(*map(column, keys), "piece", F.struct(*output_cols).alias("carried"))
        windowed_df = _with_window_columns(
            bucketed_df, [*keys, "piece"], self.order, agg_funcs
        )
        combined_cols = {}
        for name, func in agg_funcs.items():
            local = F.col(f"{name}_before")
            offset = F.col(f"carried.{name}_before")
            is_sum = func == "sum"
            combined_cols[f"{name}_before"] = (
                F.coalesce(local + offset, local, offset)
                if is_sum
                else F.greatest(local, offset)
            )
            combined_cols[f"{name}_overall"] = F.coalesce(
                f"carried.{name}_overall", f"{name}_overall"
            )
        joined_df = null_safe_join(
            windowed_df, materialize(offsets_df), [*keys, "piece"], "left"
        )
        return joined_df.withColumns(combined_cols).drop("piece", "carried")

    def _position(self) -> Column:
        key_sql, order_sql = (
            ", ".join(map(quote_identifier, cols)) for cols in (self.keys, self.order)
        )
        return F.expr(f"struct(struct({key_sql}) AS key, struct({order_sql}) AS place)")

    def _is_cut(self) -> Column:
        key_sql = ", ".join(map(quote_identifier, self.keys))
        return F.expr(
            f"xxhash64(struct({key_sql})) IN ({', '.join(map(str, self.cuts.key_hashes))})"
        )

    def _with_piece(self, df: DataFrame) -> DataFrame:
        """Add the bucket index as ``piece``, or null if the row's group is not bucketed.

        The index is the number of boundaries at or before the row. The binary search is unrolled
        into one projection per step, which keeps it eligible for codegen.
        """
        bucket = F.col("piece")
        position = self._position()
        df = df.withColumn("piece", F.when(self._is_cut(), 0))
        for bit in reversed(range(self.cuts.size.bit_length())):
            reached_bound = (
                F.get(self.cuts.positions, bucket + (2**bit - 1)) <= position
            )
            df = df.withColumn(
                "piece", bucket + F.when(reached_bound, 2**bit).otherwise(0)
            )
        return df


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    piece_rows: int = MIN_BUCKET_ROWS,
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values.

    For an even count, the two middle values are averaged. This avoids Spark's built-in ``median``,
    which holds all of a group's distinct values in one task's memory.
    """
    group_cols = [column(key) for key in keys]
    non_null_df = df.filter(column(value_col).isNotNull())
    counts_df = materialize(
        non_null_df.groupBy(*group_cols, column(value_col)).agg(
            F.count("*").alias("copies")
        )
    )
    ranked_df = OrderedGroups.of(counts_df, keys, [value_col], piece_rows).scan(
        counts_df, sums=["copies"]
    )
    count_before = "coalesce(copies_before, 0)"
    middle_df = ranked_df.filter(
        f"copies_overall BETWEEN 2 * {count_before} AND 2 * ({count_before} + copies)"
    )
    return middle_df.groupBy(*group_cols).agg(F.avg(column(value_col)).alias("median"))


def _with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_funcs: dict[str, str],
) -> DataFrame:
    group_window = (
        f"PARTITION BY {', '.join(map(quote_identifier, keys))}" if keys else ""
    )
    preceding_window = (
        f"{group_window} ORDER BY {', '.join(map(quote_identifier, order_cols))}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    window_exprs = (
        f"{func}({name}) OVER ({window}) AS {name}_{scope}"
        for scope, window in (("before", preceding_window), ("overall", group_window))
        for name, func in agg_funcs.items()
    )
    return df.selectExpr("*", *window_exprs)
