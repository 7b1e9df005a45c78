"""Reconciling a table with a source of truth in one pass.

``classify`` full-outer-joins the target with the source on the merge key,
with a presence marker on each side, and labels each key INSERT, UPDATE,
DELETE or nothing. The change feed and the merged table are two projections
of that one join, so the dry run and the apply can never disagree.

Keys that the source mentions only through rejected objects are *protected*:
their target rows are neither updated nor deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetbook.functions.text import name_key
from fleetbook.operators.numbering import global_row_number

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


def _differs(t: Column, s: Column, is_text: bool, compare: str) -> Column:
    if compare == "exact":
        return ~t.eqNullSafe(s)
    if compare == "sql":
        # Database rules: a NULL on either side never differs; text compares
        # under the case-insensitive, trailing-space-insensitive collation.
        if is_text:
            return F.coalesce(name_key(t) != name_key(s), F.lit(False))
        return F.coalesce(t != s, F.lit(False))
    raise ValueError(f"unknown compare mode {compare!r}")


def classify(target: DataFrame, source: DataFrame, key: Sequence[str], columns: Sequence[str],
             compare_columns: Sequence[str] | None = None, protected: DataFrame | None = None,
             text_keys: Sequence[str] = (), compare: str = "exact",
             add_missing: bool = True, cleanup: bool = True, update: bool = True,
             keep_target: Sequence[str] = (),
             compare_as: dict | None = None) -> DataFrame:
    """Label every key of target and source.

    Returns ``_action`` (NULL for no change), ``_old`` (target row or NULL) and
    ``_new`` (the row after the merge, NULL when deleted), each a struct of
    ``columns``. ``source`` must hold one row per non-NULL key. Keys in
    ``text_keys`` match under the case-insensitive collation. Columns in
    ``keep_target`` are never taken from the source on update; ``compare_as``
    maps a column to a function applied to both sides before comparing.
    """
    if not key:
        raise ValueError("a merge needs a key")
    compare_columns = list(compare_columns or [c for c in columns if c not in key])
    t = target.select(*[F.col(c) for c in columns]).withColumn("_fb_t", F.lit(True))
    s = source.select(*[F.col(c) for c in columns]).withColumn("_fb_s", F.lit(True)) \
        .withColumn("_fb_valid", F.lit(True))
    def key_match(left, right):
        cond = None
        for k in key:
            lk, rk = left[k], right[k]
            eq = name_key(lk) == name_key(rk) if k in text_keys else lk == rk
            cond = eq if cond is None else cond & eq
        return cond

    if protected is not None:
        if text_keys:
            # One protected row per key under the collation, or a target row
            # would match each spelling of its key.
            groups = [(name_key(F.col(k)) if k in text_keys else F.col(k)).alias(f"_fb_g{i}")
                      for i, k in enumerate(key)]
            p = protected.groupBy(*groups).agg(*[F.min(k).alias(k) for k in key]).select(*key)
        else:
            p = protected.select(*key).dropDuplicates()
        valid_keys = s.select(*[F.col(k).alias(f"_fb_v_{k}") for k in key])
        cond = None
        for k in key:
            pk, vk = F.col(k), F.col(f"_fb_v_{k}")
            eq = name_key(pk) == name_key(vk) if k in text_keys else pk == vk
            cond = eq if cond is None else cond & eq
        blocked = p.join(valid_keys, cond, "left_anti")
        blank = blocked.select(*key, *[F.lit(None).cast(source.schema[c].dataType).alias(c)
                                       for c in columns if c not in key])
        s = s.unionByName(blank.select(*columns).withColumn("_fb_s", F.lit(True))
                          .withColumn("_fb_valid", F.lit(False)))
    ta, sa = t.alias("t"), s.alias("s")
    j = ta.join(sa, key_match(ta, sa), "full_outer")
    types = {f.name: f.dataType for f in target.schema.fields}
    changed = F.lit(False)
    compare_as = compare_as or {}
    for c in compare_columns:
        norm = compare_as.get(c, lambda x: x)
        changed = changed | _differs(norm(F.col(f"t.{c}")), norm(F.col(f"s.{c}")),
                                     isinstance(types[c], StringType), compare)
    in_t = F.col("t._fb_t").isNotNull()
    in_s = F.col("s._fb_s").isNotNull()
    valid = F.coalesce(F.col("s._fb_valid"), F.lit(False))
    action = (F.when(in_t & in_s & valid & changed & F.lit(update), F.lit(UPDATE))
              .when(in_t & ~in_s & F.lit(cleanup), F.lit(DELETE))
              .when(~in_t & in_s & valid & F.lit(add_missing), F.lit(INSERT)))
    old = F.when(in_t, F.struct(*[F.col(f"t.{c}").alias(c) for c in columns]))
    upd = F.struct(*[(F.col(f"t.{c}") if c in keep_target else F.col(f"s.{c}")).alias(c)
                     for c in columns])
    new = (F.when(action == UPDATE, upd)
           .when(action == INSERT, F.struct(*[F.col(f"s.{c}").alias(c) for c in columns]))
           .when(action == DELETE, F.lit(None))
           .when(in_t, old))
    return j.select(action.alias("_action"), old.alias("_old"), new.alias("_new"))


def change_feed(classified: DataFrame, key: str) -> DataFrame:
    """One row per change: action, key, inserted (new image) and deleted (old image)."""
    changes = classified.where(F.col("_action").isNotNull())
    key_value = F.coalesce(F.col("_new").getField(key), F.col("_old").getField(key))
    return changes.select(
        F.col("_action").alias("action"), key_value.alias(key),
        F.when(F.col("_action") != DELETE, F.col("_new")).alias("inserted"),
        F.when(F.col("_action") != INSERT, F.col("_old")).alias("deleted"))


def merged_rows(classified: DataFrame) -> DataFrame:
    """The table after the merge."""
    return classified.where(F.col("_new").isNotNull()).select("_new.*")


def assign_ids(new_rows: DataFrame, id_column: str, order: Sequence[Column],
               highest: Column) -> DataFrame:
    """Number rows without an id as ``highest + 1, 2, ...`` in ``order``.

    ``highest`` is a scalar column (for example the ``scalar()`` of a max
    aggregate over every id in use), so the ids never collide and are dense.
    """
    numbered = global_row_number(new_rows.drop(id_column), order, id_column,
                                 offset=F.coalesce(highest, F.lit(0)))
    return numbered


def insert_new_groups(headers: DataFrame, details: DataFrame, keys: Sequence[str],
                      id_column: str, link_column: str) -> DataFrame:
    """Headers plus one new header per distinct key of unlinked details that
    no header has yet, numbered above the highest header id in key order."""
    unlinked = details.where(F.col(link_column).isNull()).select(*keys).distinct()
    missing = unlinked.join(headers.select(*keys), list(keys), "left_anti")
    highest = headers.agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]
    numbered = global_row_number(missing, [F.col(k) for k in keys], id_column,
                                 offset=F.lit(highest))
    return headers.unionByName(numbered, allowMissingColumns=True)


def update_from_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str], column: str,
                     value: str, where: Column | None = None) -> DataFrame:
    """Set ``column`` from ``lookup.value`` where a unique lookup row matches
    and ``where`` holds; every other row keeps its value."""
    look = lookup.select(*on, F.col(value).alias("_fb_value"),
                         F.lit(True).alias("_fb_hit")).dropDuplicates(list(on))
    j = rows.join(look, list(on), "left")
    cond = F.coalesce(F.col("_fb_hit"), F.lit(False))
    if where is not None:
        cond = cond & where
    return j.withColumn(column, F.when(cond, F.col("_fb_value")).otherwise(F.col(column))) \
        .select(*rows.columns)
