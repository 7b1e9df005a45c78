"""Integrity checks over whole tables: schema conformance, duplicate keys,
orphaned references, delete blockers and column defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType,
                               TimestampNTZType)

from fleetbook.session import checkpoint_root
from fleetbook.tables import TableSpec

_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
_WIDE = "decimal(38,10)"


def _integral(text: Column, target: str) -> Column:
    """A number sent as text, converted when it is a whole number in range."""
    direct = (text).try_cast(target)
    wide = (text).try_cast(_WIDE)
    via_decimal = F.when(wide == F.floor(wide), (wide).try_cast(target))
    return F.coalesce(direct, via_decimal)


def typed_value(text: Column, data_type) -> tuple[Column, Column]:
    """(value, converts) for a column sent as text.

    ``converts`` is false when the text is present but is no valid value of the
    type; integer overflow of a decimal counts as converting (see precision).
    """
    present = text.isNotNull()
    if isinstance(data_type, LongType):
        v = _integral(text, "bigint")
    elif isinstance(data_type, IntegerType):
        v = _integral(text, "int")
    elif isinstance(data_type, DecimalType):
        wide = (text).try_cast(_WIDE)
        number = wide.isNotNull() | text.rlike(_NUMBER_TEXT)  # also one too large for any decimal
        return (wide).try_cast(data_type.simpleString()), ~present | number
    elif isinstance(data_type, TimestampNTZType):
        v = F.when(text.rlike(_TIMESTAMP_TEXT), (text).try_cast("timestamp_ntz"))
    elif isinstance(data_type, StringType):
        return text, F.lit(True)
    else:
        v = (text).try_cast(data_type.simpleString())
    return v, ~present | v.isNotNull()


def conform(raw: DataFrame, spec: TableSpec, keep: Sequence[str] = (),
            key_required: bool = False) -> DataFrame:
    """Type text columns by ``spec`` and list why a row breaks it.

    ``raw`` has one string column per spec column (NULL when absent). The
    result has ``keep`` columns, the typed columns and ``reasons``: sorted,
    distinct codes ``type:<col>``, ``null:<col>``, ``length:<col>`` and
    ``precision:<col>`` (empty when valid).
    """
    values, checks = [], []
    required = set(spec.required) | (set(spec.key) if key_required else set())
    for f in spec.schema.fields:
        text = F.col(f.name)
        value, converts = typed_value(text, f.dataType)
        values.append(value.alias(f.name))
        checks.append(F.when(~converts, F.lit(f"type:{f.name}")))
        if f.name in required:
            checks.append(F.when(text.isNull(), F.lit(f"null:{f.name}")))
        if f.name in spec.max_length:
            checks.append(F.when(F.char_length(text) > spec.max_length[f.name],
                                 F.lit(f"length:{f.name}")))
        if isinstance(f.dataType, DecimalType):
            wide = (text).try_cast(_WIDE)
            checks.append(F.when(wide.isNotNull() & value.isNull(),
                                 F.lit(f"precision:{f.name}")))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return raw.select(*keep, *values, reasons.alias("reasons"))


def duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (NULLs group together), with counts."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where("count > 1")


def orphans(child: DataFrame, parent: DataFrame, fk: Mapping[str, str]) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row."""
    cond = None
    for c in fk:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in fk.items()]).distinct()
    return child.where(cond).join(parent_keys, list(fk), "left_anti")


def apply_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill NULL columns with their declared default; other values are kept."""
    return rows.withColumns({c: F.coalesce(F.col(c), d.cast(rows.schema[c].dataType))
                             for c, d in defaults.items()})


def _flag(rows: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """Set ``flag`` on the rows whose ``column`` is in the only column of ``keys``."""
    found = keys.select(F.col(keys.columns[0]).alias("_fb_key")).distinct()
    return (rows.join(found, rows[column] == found["_fb_key"], "left")
            .withColumn(flag, F.col(flag) | F.col("_fb_key").isNotNull()).drop("_fb_key"))


def cascade_delete(tables: Mapping[str, DataFrame], deleted: Mapping[str, Column],
                   edges: Sequence[tuple[str, str, str, str, bool]]) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """Delete rows with all that hangs on them, unless rows that stay need them.

    ``deleted`` maps a table to the condition of the rows to delete; NULL is
    false. ``edges`` are ``(child, column, parent, parent_column, cascades)``,
    a table's own parents before its children. A delete that reaches a row
    which a staying row names along a key that doesn't cascade is undone as a
    whole: its parents and children stay. That can block others, so the check
    repeats until none is blocked.

    Returns the tables after the delete and the blockers ``(table_name, column,
    key, rows)``: how many staying rows name a key that was to be deleted.
    """
    never = F.lit(False)
    state = {name: rows.withColumn("_fb_root", F.coalesce(deleted.get(name, never), never))
             for name, rows in tables.items()}
    gone, held, report = F.col("_fb_gone"), F.col("_fb_held"), None
    while True:
        state = {name: rows.withColumns({"_fb_gone": F.col("_fb_root"), "_fb_held": never})
                 for name, rows in state.items()}
        for child, column, parent, parent_column, cascades in edges:
            if cascades:
                state[child] = _flag(state[child], column, state[parent].where(gone).select(parent_column), "_fb_gone")
        for child, column, parent, parent_column, cascades in reversed(edges):
            stays = gone & held if cascades else ~gone | held
            state[parent] = _flag(state[parent], parent_column, state[child].where(stays).select(column), "_fb_held")
        if any(not edge[4] for edge in edges):
            checkpoint_root(next(iter(state.values())).sparkSession)
            state = {name: rows.checkpoint() for name, rows in state.items()}
        for child, column, parent, parent_column, cascades in edges:
            if not cascades:
                wanted = state[parent].where(gone).select(F.col(parent_column).alias("key")).distinct()
                found = (state[child].where(~gone | held).select(F.col(column).alias("key")).join(wanted, "key")
                         .groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(child).alias("table_name"), F.lit(column).alias("column"), "key", "rows"))
                report = found if report is None else report.unionByName(found)
        undone = F.col("_fb_root") & held
        if report is None or all(rows.where(undone).isEmpty() for rows in state.values()):
            return {name: rows.where(~gone).select(tables[name].columns) for name, rows in state.items()}, report
        state = {name: rows.withColumn("_fb_root", F.col("_fb_root") & ~held) for name, rows in state.items()}
