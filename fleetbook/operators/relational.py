"""Relational pieces: previous-period pairing, partial rollups, ordered text
aggregation, override unions and nesting of child rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_period(df: DataFrame, keys: Sequence[str], period: str,
                    columns: Sequence[str], prefix: str = "prior_") -> DataFrame:
    """Attach the same key's values for exactly ``period - 1``.

    A ``lag`` over the key's periods, kept only when the lagged period is the
    one just before; equal to the self-join on ``period - 1`` but one shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    prev = F.lag(period).over(w)
    out = df.withColumn("_fb_prev_period", prev)
    for c in columns:
        out = out.withColumn(prefix + c, F.when(F.col("_fb_prev_period") == F.col(period) - 1,
                                               F.lag(c).over(w)))
    out = out.withColumn(prefix + "present", F.col("_fb_prev_period") == F.col(period) - 1)
    return out.drop("_fb_prev_period")


def partial_rollup(df: DataFrame, fixed: str, levels: Sequence[str],
                   measures: Sequence[Column]) -> DataFrame:
    """Roll ``levels`` up inside each ``fixed`` key, without a grand total."""
    sets = [[fixed, *levels[:i]] for i in range(len(levels), -1, -1)]
    return df.groupingSets(sets, fixed, *levels).agg(*measures)


def ordered_concat(df: DataFrame, keys: Sequence[str], value: str, separator: str,
                   order: Sequence[str], name: str) -> DataFrame:
    """Join each group's non-NULL strings in order (``listagg ... WITHIN GROUP``)."""
    order_sql = ", ".join(f"`{o}`" for o in order)
    sep = separator.replace("'", "''")
    agg = F.expr(f"listagg(`{value}`, '{sep}') WITHIN GROUP (ORDER BY {order_sql})")
    return df.groupBy(*keys).agg(agg.alias(name))


def override_union(defaults: DataFrame, overrides: DataFrame, group: Sequence[str]) -> DataFrame:
    """Where a group has any override rows they replace all its default rows."""
    kept = defaults.join(overrides.select(*group).distinct(), list(group), "left_anti")
    return kept.unionByName(overrides)


def nest(parent: DataFrame, child: DataFrame, key: str, name: str,
         order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Attach each parent's child rows as an ordered array; childless parents stay
    with a NULL array. Children are aggregated before the join so that several
    nested tables never multiply."""
    packed = (child.groupBy(key)
              .agg(F.sort_array(F.collect_list(F.struct(
                  *[F.col(o).alias(f"_fb_o{i}") for i, o in enumerate(order)],
                  *[F.col(f) for f in fields]))).alias("_fb_items")))
    items = F.transform("_fb_items", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return parent.join(packed, key, "left").withColumn(name, items).drop("_fb_items")
