"""Running aggregates and row numbers over groups of any size.

A standard window processes each group in a single task. This module range-partitions rows into slices
of similar size, so a skewed group spans many slices. Each slice is aggregated independently and then
combined with the totals of the preceding slices, held in a table with at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.operators.lookups import union_by_name

Measures = Mapping[str, str]
"""Maps each column name to its aggregate function: sum, min, max, bit_or or bit_xor."""

_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "bit_or": "coalesce({0} | {1}, {0}, {1})",
    "bit_xor": "coalesce({0} ^ {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def build_agg_columns(measures: Measures) -> list[Column]:
    """Build one aggregate expression per measure, aliased to the measure's name."""
    return [
        F.expr(f"{agg_func}({name}) AS {name}") for name, agg_func in measures.items()
    ]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Measures,
    inclusive: bool = True,
) -> DataFrame:
    """Replace each measure with its running aggregate within the group, ignoring nulls.

    If ``inclusive`` is false, the current row is excluded, so the first row of a group gets null.
    If ``keys`` is empty, the whole table is one group.
    """
    group_cols = list(keys) or ["_all"]
    sliced = _with_slice_id(
        df if keys else df.withColumn("_all", F.lit(0)), [*group_cols, *order]
    )
    window = Window.partitionBy("_slice", *keys).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    slice_aggs = {
        name: F.expr(f"{agg_func}({name})").over(window)
        for name, agg_func in measures.items()
    }
    slice_count = sliced.rdd.getNumPartitions()
    if slice_count <= 1:
        return sliced.withColumns(slice_aggs).drop("_slice", "_all")

    sliced = sliced.withColumn("_group", F.struct(*group_cols))
    prior_totals = _aggregate_prior_slices(
        _filter_boundary_groups(sliced) if keys else sliced, measures
    )
    totals = {
        name: F.expr(_MERGE_TEMPLATES[agg_func].format(name, f"_{name}_before"))
        for name, agg_func in measures.items()
    }
    return (
        sliced.repartitionById(slice_count, "_slice")
        .withColumns(slice_aggs)
        .join(F.broadcast(prior_totals), ["_slice", "_group"], "left")
        .withColumns(totals)
        .select(*df.columns)
    )


def _with_slice_id(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``_slice``."""
    # The hash is a tiebreaker that lets rows with equal sort keys fall into different slices.
    scalar_cols = ", ".join(
        name for name, data_type in df.dtypes if "<" not in data_type
    )
    partitioned = df.repartitionByRange(*order, F.expr(f"xxhash64({scalar_cols})"))
    # Partition boundaries are sampled, so pin the result before several plan branches depend on them.
    return pin(partitioned.withColumn("_slice", F.spark_partition_id()))


def _filter_boundary_groups(sliced: DataFrame) -> DataFrame:
    """Keep the rows of each slice's first and last group, the only groups that can cross a slice boundary."""
    slice_bounds = sliced.groupBy("_slice").agg(
        F.expr("array(min(_group), max(_group)) AS _groups")
    )
    boundary_groups = slice_bounds.selectExpr("_slice", "explode(_groups) AS _group")
    return sliced.join(F.broadcast(boundary_groups), ["_slice", "_group"], "left_semi")


def _aggregate_prior_slices(sliced: DataFrame, measures: Measures) -> DataFrame:
    """For each slice and group, aggregate the group's measures over all preceding slices."""
    window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggs = [
        F.expr(f"{agg_func}({name})").over(window).alias(f"_{name}_before")
        for name, agg_func in measures.items()
    ]
    return (
        sliced.groupBy("_slice", "_group")
        .agg(*build_agg_columns(measures))
        .select("_slice", "_group", *prior_aggs)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_sql: str, value_sql: str, output_col: str
) -> DataFrame:
    """Add ``value_sql`` from the group's previous row, like ``lag``. ``order_sql`` must yield unique values."""
    with_struct = df.selectExpr(
        "*", f"struct({order_sql} AS place, {value_sql} AS value) AS {output_col}"
    )
    lagged = with_running_aggregates(
        with_struct, keys, [F.expr(order_sql)], {output_col: "max"}, inclusive=False
    )
    return lagged.withColumn(output_col, F.expr(f"{output_col}.value"))


def aggregate_prior_events(
    probes: DataFrame, events: DataFrame, key: str, measures: Measures
) -> DataFrame:
    """For each probe row, aggregate the measures of events with the same key and a lower ``turn``."""
    combined = union_by_name(
        probes.withColumn("_asks", F.lit(True)),
        events.selectExpr(key, "turn", *measures),
    )
    return (
        with_running_aggregates(combined, [key], ["turn", F.desc("_asks")], measures)
        .where("_asks")
        .drop("_asks")
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers starting at 1, per group or across the whole table."""
    return with_running_aggregates(
        df.withColumn(output_col, F.lit(1)), keys, order, {output_col: "sum"}
    )
