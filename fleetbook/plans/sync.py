"""Syncing the cars and drivers tables with their snapshot files.

Every sync follows the same steps: type and validate the snapshot objects,
quarantine rejected objects and keys claimed by two different objects,
classify each key with one full outer join, then project either the change
feed (dry run) or the new table. New cars without an id are numbered above
every id in use. An object without an id stands for a car of equal values that
the snapshot doesn't name by id, so a second sync with the same snapshot changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetbook.functions.text import name_key
from fleetbook.functions.xmlcheck import well_formed
from fleetbook.operators import merge
from fleetbook.operators.integrity import duplicate_keys, orphans, typed_value
from fleetbook.operators.relational import override_union
from fleetbook.sources.arrays import read_arrays
from fleetbook.sources.snapshot import conformed_snapshot, snapshot_key_values
from fleetbook.runs import Run
from fleetbook.session import checkpoint_root
from fleetbook.tables import CAR_CHILDREN, CARS, DRIVERS, TERMS

CAR_COLUMNS = CARS.columns
DRIVER_COLUMNS = DRIVERS.columns
NATURAL_KEY = ("driver_id", "make", "model", "year")


@dataclass
class SnapshotSource:
    """A validated snapshot: rows to merge and rows held back."""

    rows: DataFrame          # every typed object with reasons
    keyed: DataFrame         # good objects with a key, one per key
    unkeyed: DataFrame       # good objects without a key, identical ones once
    quarantine: DataFrame    # line_no, typed columns, reasons
    mentioned: DataFrame     # every key any object carries


def conform_car_snapshot(records: DataFrame) -> DataFrame:
    """Typed cars objects with the reasons they break the cars schema."""
    return conformed_snapshot(records, CARS)


def validated(rows: DataFrame, columns, key: str | list[str], identity=None,
               rejected_conflict: bool = False) -> SnapshotSource:
    """Split typed snapshot rows into keyed, unkeyed and held-back objects.

    A key that two different valid objects claim is held back; with
    ``rejected_conflict`` a rejected object claims its key too.
    The typed rows feed five branches, so they are written once to the
    checkpoint folder instead of parsing every object's JSON five times.
    """
    identity = identity or {}
    keys = [key] if isinstance(key, str) else key
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    same = rows.withColumns({c: fn(F.col(c)) for c, fn in identity.items()})
    # Identical repeated objects count once; keep the first line.
    distinct = (same.where(F.size("reasons") == 0).groupBy(*columns)
                .agg(F.min("line_no").alias("line_no")))
    claims = same.select(*columns, "reasons").distinct() if rejected_conflict else distinct
    conflicts = (claims.where(has_key).groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("_fb_n")).where("_fb_n > 1").select(*keys))
    good = distinct.join(conflicts, keys, "left_anti")
    rejected = rows.where(F.size("reasons") > 0)
    conflicted = (rows.where(F.size("reasons") == 0).join(conflicts, keys, "left_semi")
                  .withColumn("reasons", F.array(F.lit("conflict:" + ",".join(keys)))))
    return SnapshotSource(
        rows=rows,
        keyed=good.where(has_key),
        unkeyed=good.where(~has_key),
        quarantine=rejected.unionByName(conflicted),
        mentioned=rows.where(has_key).select(*keys).distinct(),
    )


def car_snapshot(records: DataFrame) -> SnapshotSource:
    return validated(conform_car_snapshot(records), CAR_COLUMNS, "car_id")


def _highest_car_id(cars: DataFrame, rows: DataFrame):
    """The highest car id in the table and the snapshot (0 if none), as a
    literal: one small aggregate job instead of a subquery that each plan
    branch would evaluate again."""
    both = cars.select("car_id").unionByName(rows.select("car_id"))
    return F.lit(both.agg(F.coalesce(F.max("car_id"), F.lit(0))).first()[0]).cast("bigint")


def _materialized(df: DataFrame) -> DataFrame:
    """Write a result that several branches read once to the checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _stand_ins(cars: DataFrame, src: SnapshotSource) -> DataFrame:
    """The cars that an object without an id may stand for: those that no object
    names by id, and of equal ones the lowest."""
    others = [c for c in CAR_COLUMNS if c != "car_id"]
    return (cars.join(src.mentioned, "car_id", "left_anti").groupBy(*others)
            .agg(F.min("car_id").alias("car_id")))


def _same_values(left: DataFrame, right: DataFrame):
    cond = None
    for c in CAR_COLUMNS:
        if c != "car_id":
            eq = left[c].eqNullSafe(right[c])
            cond = eq if cond is None else cond & eq
    return cond


def _new_cars(cars: DataFrame, src: SnapshotSource) -> DataFrame:
    """Objects without an id that stand for no existing car, numbered."""
    known = _stand_ins(cars, src)
    fresh = src.unkeyed.join(known, _same_values(src.unkeyed, known), "left_anti")
    return merge.assign_ids(fresh, "car_id", [F.col("line_no")],
                            _highest_car_id(cars, src.rows))


def _known_unkeyed(cars: DataFrame, src: SnapshotSource) -> DataFrame:
    """car_ids of existing cars that an object without an id stands for."""
    known = _stand_ins(cars, src)
    return known.join(src.unkeyed, _same_values(known, src.unkeyed), "left_semi").select("car_id")


def _as_inserts(rows: DataFrame, columns) -> DataFrame:
    image = rows.select(F.struct(*columns).alias("_fb_s")).schema["_fb_s"].dataType
    return rows.select(F.lit(merge.INSERT).alias("_action"), F.lit(None).cast(image).alias("_old"),
                       F.struct(*columns).alias("_new"))


def classify_cars(cars: DataFrame, records: DataFrame, compare: str = "exact",
                  add_missing: bool = True, cleanup: bool = True,
                  update: bool = True, src: SnapshotSource | None = None) -> DataFrame:
    src = src or car_snapshot(records)
    protected = src.mentioned.unionByName(_known_unkeyed(cars, src))
    classified = merge.classify(cars, src.keyed, ["car_id"], CAR_COLUMNS, protected=protected,
                                compare=compare, add_missing=add_missing, cleanup=cleanup,
                                update=update)
    if add_missing:
        classified = classified.unionByName(_as_inserts(_new_cars(cars, src), CAR_COLUMNS))
    return classified


def sync_cars(cars: DataFrame, records: DataFrame) -> DataFrame:
    """The cars table made equal to its snapshot."""
    return merge.merged_rows(classify_cars(cars, records))


def cars_change_feed(cars: DataFrame, records: DataFrame, compare: str = "exact") -> DataFrame:
    """Dry run of the cars sync: one row per insert, update or delete."""
    return merge.change_feed(classify_cars(cars, records, compare=compare), "car_id")


def update_changed_cars(cars: DataFrame, records: DataFrame) -> DataFrame:
    return merge.merged_rows(classify_cars(cars, records, add_missing=False, cleanup=False))


def insert_missing_cars(cars: DataFrame, records: DataFrame) -> DataFrame:
    return merge.merged_rows(classify_cars(cars, records, cleanup=False, update=False))


def delete_absent_cars(cars: DataFrame, records: DataFrame) -> DataFrame:
    """Cars whose id some snapshot object carries, whatever its other values."""
    ids = snapshot_key_values(records, CARS).where(F.col("car_id").isNotNull()).select("car_id")
    return cars.join(ids.distinct(), "car_id", "left_semi")


def assign_car_ids(cars: DataFrame, records: DataFrame) -> DataFrame:
    """Ids for valid snapshot cars that come without one (identical ones once)."""
    rows = conform_car_snapshot(records)
    unkeyed = (rows.where((F.size("reasons") == 0) & F.col("car_id").isNull())
               .groupBy(*CAR_COLUMNS).agg(F.min("line_no").alias("line_no")))
    highest = F.greatest(cars.agg(F.max("car_id")).scalar(),
                         snapshot_key_values(records, CARS).agg(F.max("car_id")).scalar(),
                         F.lit(0))
    return merge.assign_ids(unkeyed, "car_id", [F.col("line_no")], highest) \
        .select("line_no", "car_id")


def merge_cars_on_natural_key(cars: DataFrame, records: DataFrame) -> DataFrame:
    """Sync cars matching on (driver_id, make, model, year); make and model
    compare under the case-insensitive collation; car_id is kept on a match."""
    rows = _materialized(conform_car_snapshot(records))
    valid = rows.where(F.size("reasons") == 0).drop("reasons")
    distinct = valid.groupBy(*CAR_COLUMNS).agg(F.min("line_no").alias("line_no"))
    keyed = distinct.withColumns({"_fb_make": name_key("make"), "_fb_model": name_key("model")})
    conflict_keys = (keyed.groupBy("driver_id", "_fb_make", "_fb_model", "year")
                     .agg(F.count(F.lit(1)).alias("_fb_n")).where("_fb_n > 1")
                     .drop("_fb_n"))
    kcols = ["driver_id", "_fb_make", "_fb_model", "year"]
    good = keyed.join(conflict_keys, kcols, "left_anti").drop("_fb_make", "_fb_model")
    quarantined = (rows.where(F.size("reasons") > 0).select(*NATURAL_KEY)
                   .unionByName(keyed.join(conflict_keys, kcols, "left_semi")
                                .select(*NATURAL_KEY)))
    classified = _materialized(merge.classify(
        cars, good, list(NATURAL_KEY), CAR_COLUMNS,
        compare_columns=[c for c in CAR_COLUMNS if c != "car_id"],
        protected=quarantined, text_keys=("make", "model"), keep_target=("car_id",)))
    kept = classified.where(F.col("_action").isNull() | (F.col("_action") == merge.UPDATE)) \
        .where(F.col("_new").isNotNull()).select("_new.*")
    inserts = classified.where(F.col("_action") == merge.INSERT).select("_new.*") \
        .join(good.select(*NATURAL_KEY, "line_no"), list(NATURAL_KEY), "left")
    # An insert keeps its own id unless it is NULL, in use, or taken by an
    # earlier line of the same snapshot.
    first_use = (inserts.where(F.col("car_id").isNotNull())
                 .groupBy("car_id").agg(F.min("line_no").alias("_fb_first")))
    marked = (inserts.join(first_use, "car_id", "left")
              .join(cars.select(F.col("car_id").alias("_fb_used")),
                    F.col("car_id") == F.col("_fb_used"), "left"))
    own = F.col("car_id").isNotNull() & F.col("_fb_used").isNull() & \
        (F.col("line_no") == F.col("_fb_first"))
    keep_id = marked.where(own).select(*CAR_COLUMNS)
    renumber = marked.where(~own).select(*CAR_COLUMNS, "line_no")
    renumbered = merge.assign_ids(renumber, "car_id", [F.col("line_no")],
                                  _highest_car_id(cars, rows)).select(*CAR_COLUMNS)
    return kept.select(*CAR_COLUMNS).unionByName(keep_id).unionByName(renumbered)


# ---------------------------------------------------------------- drivers

def _upper(c):
    return F.upper(c)


def conform_driver_snapshot(records: DataFrame) -> DataFrame:
    return conformed_snapshot(records, DRIVERS, key_required=True)


def driver_snapshot(records: DataFrame) -> SnapshotSource:
    return validated(conform_driver_snapshot(records), DRIVER_COLUMNS, "driver_id",
                      identity={"user_id": _upper}, rejected_conflict=True)


def classify_drivers(drivers: DataFrame, records: DataFrame, src: SnapshotSource | None = None,
                     add_missing: bool = True, cleanup: bool = True) -> DataFrame:
    src = src or driver_snapshot(records)
    return merge.classify(drivers, src.keyed, ["driver_id"], DRIVER_COLUMNS,
                          protected=src.mentioned, compare_as={"user_id": _upper},
                          add_missing=add_missing, cleanup=cleanup)


def sync_drivers(drivers: DataFrame, records: DataFrame) -> DataFrame:
    return merge.merged_rows(classify_drivers(drivers, records))


def drivers_change_feed(drivers: DataFrame, records: DataFrame) -> DataFrame:
    return merge.change_feed(classify_drivers(drivers, records), "driver_id")


def overlay_driver_snapshot(drivers: DataFrame, records: DataFrame) -> DataFrame:
    """Snapshot rows replace all table rows of every driver id they mention."""
    rows = conformed_snapshot(records, DRIVERS).where(F.col("driver_id").isNotNull())
    overrides = rows.select(*DRIVER_COLUMNS, F.lit("snapshot").alias("source"))
    defaults = drivers.select(*DRIVER_COLUMNS, F.lit("table").alias("source"))
    return override_union(defaults, overrides, ["driver_id"])


# ---------------------------------------------------------------- checks

def orphan_car_references(cars: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Rows of the car-linked tables whose non-NULL car_id names no car."""
    parts = []
    for table, id_col in CAR_CHILDREN.items():
        if table not in children:
            continue
        bad = orphans(children[table], cars, {"car_id": "car_id"})
        parts.append(bad.select(F.lit(table).alias("table_name"),
                                F.col(id_col).cast("bigint").alias("row_id"),
                                F.col("car_id").cast("bigint").alias("car_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_car_drivers(cars: DataFrame, drivers: DataFrame, records: DataFrame) -> DataFrame:
    """Cars whose driver does not exist, now and after both snapshot syncs."""
    def check(stage, c, d):
        return orphans(c, d, {"driver_id": "driver_id"}).select(
            F.lit(stage).alias("stage"), "car_id", "driver_id")
    return check("current", cars, drivers).unionByName(
        check("synced", sync_cars(cars, records), sync_drivers(drivers, records)))


def car_delete_blockers(cars: DataFrame, records: DataFrame,
                        children: dict[str, DataFrame]) -> DataFrame:
    """Child rows naming a car the snapshot sync would delete, counted per table."""
    deleted = _materialized(cars_change_feed(cars, records)
                            .where(F.col("action") == merge.DELETE).select("car_id"))
    parts = []
    for table in CAR_CHILDREN:
        if table not in children:
            continue
        # Filter by the (small) set of deleted cars first, then count.
        counted = (children[table].join(deleted, "car_id", "left_semi")
                   .groupBy("car_id").agg(F.count(F.lit(1)).alias("rows")))
        parts.append(counted.select("car_id", F.lit(table).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_duplicate_keys(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Key values held by more than one record of the same routed file."""
    key_of = {"Cars": (CARS, "car_id"), "Drivers": (DRIVERS, "driver_id"),
              "Terms": (TERMS, "term_id")}
    routed = routes.where("routed").select("file_name", "table_name")
    parts = []
    for table, (spec, key) in key_of.items():
        files = routed.where(F.col("table_name") == table).select("file_name")
        recs = records.join(files, "file_name", "left_semi").dropDuplicates(["file_name",
                                                                             "line_no"])
        schema = StructType([StructField(key, StringType(), True)])
        value, _ = typed_value(F.from_json("record", schema).getField(key), spec.type_of(key))
        parts.append(recs.select("file_name", value.cast("bigint").alias("key_value"), "record"))
    keyed = parts[0]
    for p in parts[1:]:
        keyed = keyed.unionByName(p)
    counted = keyed.groupBy("file_name", "key_value").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("record").alias("distinct_records"))
    return counted.where("copies > 1")


# ---------------------------------------------------------------- applying a sync

def load_snapshot_records(spark, snapshot: str) -> DataFrame:
    """Snapshot objects as ``(file_name, line_no, record)`` from either a
    Parquet table of records or a folder of single-array JSON files."""
    if snapshot.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(snapshot)
    return read_arrays(spark, snapshot)


def apply_sync(spark, snapshot: str, table: str, out: str, kind: str = "cars") -> DataFrame:
    """Sync the table at ``table`` (Parquet) with the snapshot at ``snapshot``
    and publish ``<kind>`` (the new table) and ``quarantine`` (held-back objects
    with reasons) below ``out``. The sync is a pure function of its inputs, so a
    rerun with the same snapshot gives the same rows. Returns the new table as
    written."""
    records = load_snapshot_records(spark, snapshot)
    current = spark.read.parquet(table)
    if kind == "cars":
        src = car_snapshot(records)
        new = merge.merged_rows(classify_cars(current, records, src=src))
    elif kind == "drivers":
        src = driver_snapshot(records)
        new = merge.merged_rows(classify_drivers(current, records, src=src))
    else:
        raise ValueError(f"no sync for {kind!r}")
    run = Run(spark, out)
    run.write(src.quarantine, "quarantine")
    run.write(new, kind)
    run.publish()
    return run.read(kind)


ACTIONS = (merge.INSERT, merge.UPDATE, merge.DELETE, "QUARANTINE")


def _action_counts(spark, table: str, feed: DataFrame, quarantine: DataFrame) -> DataFrame:
    actions = spark.createDataFrame([(a,) for a in ACTIONS], "action string")
    counted = feed.groupBy("action").agg(F.count(F.lit(1)).alias("count")).unionByName(
        quarantine.agg(F.count(F.lit(1)).alias("count")).withColumn("action",
                                                                     F.lit("QUARANTINE")))
    return actions.join(counted, "action", "left").select(
        F.lit(table).alias("table_name"), "action",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def sync_vehicle_tables(spark, drivers: DataFrame, cars: DataFrame, records: DataFrame,
                        children: dict[str, DataFrame], out: str) -> DataFrame:
    """Sync drivers and cars together and publish them only if the final
    state is clean.

    Keys must be unique and non-NULL, every car's driver must exist and every
    child row's car must exist. Only then are ``drivers`` and ``cars`` written
    and published below ``out``; on a violation nothing is written there and the
    inputs are never touched. Returns
    ``(table_name, action, count)`` rows.
    """
    driver_src, car_src = driver_snapshot(records), car_snapshot(records)
    driver_classes = _materialized(classify_drivers(drivers, records, src=driver_src))
    car_classes = _materialized(classify_cars(cars, records, src=car_src))
    new_drivers, new_cars = merge.merged_rows(driver_classes), merge.merged_rows(car_classes)

    counts = _action_counts(spark, "drivers", merge.change_feed(driver_classes, "driver_id"),
                            driver_src.quarantine).unionByName(
        _action_counts(spark, "cars", merge.change_feed(car_classes, "car_id"),
                       car_src.quarantine))

    def count_row(table, action, df):
        return df.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(table).alias("table_name"), F.lit(action).alias("action"), "count")

    def surplus_row(table, df, key):
        dup = duplicate_keys(df, [key]).agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("count"))
        nulls = df.where(F.col(key).isNull()).agg(F.count(F.lit(1))).scalar()
        return dup.select(F.lit(table).alias("table_name"), F.lit("DUPLICATE").alias("action"),
                          (F.col("count") + nulls).cast("bigint").alias("count"))

    checks = [surplus_row("drivers", new_drivers, "driver_id"),
              surplus_row("cars", new_cars, "car_id"),
              count_row("cars", "ORPHAN", orphans(new_cars, new_drivers,
                                                  {"driver_id": "driver_id"}))]
    for table in CAR_CHILDREN:
        if table in children:
            checks.append(count_row(table, "ORPHAN",
                                    orphans(children[table], new_cars, {"car_id": "car_id"})))
    problems = checks[0]
    for c in checks[1:]:
        problems = problems.unionByName(c)
    problems = problems.checkpoint(eager=True)
    clean = problems.agg(F.sum("count")).first()[0] == 0
    if clean:
        run = Run(spark, out)
        run.write(new_drivers, "drivers")
        run.write(new_cars, "cars")
        run.publish()
    published = spark.createDataFrame([("all", "PUBLISHED", 1 if clean else 0)],
                                      "table_name string, action string, count bigint")
    return counts.unionByName(problems).unionByName(published)


def validate_terms_rules(records: DataFrame) -> DataFrame:
    """Whether each terms object's ``rules`` text is one well-formed XML document."""
    terms = conformed_snapshot(records, TERMS, file_name=None)
    with_rules = terms.where(F.col("rules").isNotNull())
    return with_rules.select("line_no", "term_id", well_formed("rules").alias("is_valid"))


# ---------------------------------------------------------------- SQL of the results

_CARS_FILE = "'[Vehicles].[Cars].json'"

CONFORM_CAR_SNAPSHOT_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (line_no) line_no, record FROM snapshot_records WHERE file_name = {_CARS_FILE}),
t AS (
  SELECT line_no,
    json_extract_string(record, '$.car_id') AS car_id_t,
    json_extract_string(record, '$.driver_id') AS driver_id_t,
    json_extract_string(record, '$.make') AS make,
    json_extract_string(record, '$.model') AS model,
    json_extract_string(record, '$.year') AS year_t,
    json_extract_string(record, '$.sub_model') AS sub_model,
    json_extract_string(record, '$.starting_miles') AS miles_t,
    json_extract_string(record, '$.notes') AS notes,
    json_extract_string(record, '$.purchased_date') AS purchased_t,
    json_extract_string(record, '$.sold_date') AS sold_t
  FROM r),
v AS (
  SELECT *,
    TRY_CAST(TRY_CAST(car_id_t AS DECIMAL(38,10)) AS BIGINT) AS car_id_v,
    TRY_CAST(car_id_t AS DECIMAL(38,10)) AS car_id_d,
    TRY_CAST(driver_id_t AS DECIMAL(38,10)) AS driver_id_d,
    TRY_CAST(year_t AS DECIMAL(38,10)) AS year_d,
    TRY_CAST(miles_t AS DECIMAL(38,10)) AS miles_d,
    CASE WHEN regexp_full_match(purchased_t, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?')
         THEN TRY_CAST(replace(purchased_t, 'T', ' ') AS TIMESTAMP) END AS purchased_v,
    CASE WHEN regexp_full_match(sold_t, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?')
         THEN TRY_CAST(replace(sold_t, 'T', ' ') AS TIMESTAMP) END AS sold_v
  FROM t)
SELECT line_no,
  CASE WHEN car_id_d = floor(car_id_d) THEN CAST(car_id_d AS BIGINT) END AS car_id,
  CASE WHEN driver_id_d = floor(driver_id_d) THEN CAST(driver_id_d AS BIGINT) END AS driver_id,
  make, model,
  CASE WHEN year_d = floor(year_d) THEN CAST(year_d AS INTEGER) END AS year,
  sub_model,
  CASE WHEN abs(miles_d) < 10000000000 THEN CAST(miles_d AS DECIMAL(12,2)) END AS starting_miles,
  notes, purchased_v AS purchased_date, sold_v AS sold_date,
  list_sort(list_distinct(list_filter([
    CASE WHEN car_id_t IS NOT NULL AND (car_id_d IS NULL OR car_id_d <> floor(car_id_d)) THEN 'type:car_id' END,
    CASE WHEN driver_id_t IS NOT NULL AND (driver_id_d IS NULL OR driver_id_d <> floor(driver_id_d)) THEN 'type:driver_id' END,
    CASE WHEN driver_id_t IS NULL THEN 'null:driver_id' END,
    CASE WHEN make IS NULL THEN 'null:make' END,
    CASE WHEN model IS NULL THEN 'null:model' END,
    CASE WHEN year_t IS NOT NULL AND (year_d IS NULL OR year_d <> floor(year_d)) THEN 'type:year' END,
    CASE WHEN year_t IS NULL THEN 'null:year' END,
    CASE WHEN miles_t IS NOT NULL AND miles_d IS NULL THEN 'type:starting_miles' END,
    CASE WHEN miles_t IS NULL THEN 'null:starting_miles' END,
    CASE WHEN miles_d IS NOT NULL AND abs(miles_d) >= 10000000000 THEN 'precision:starting_miles' END,
    CASE WHEN length(make) > 100 THEN 'length:make' END,
    CASE WHEN length(model) > 100 THEN 'length:model' END,
    CASE WHEN length(sub_model) > 100 THEN 'length:sub_model' END,
    CASE WHEN purchased_t IS NOT NULL AND purchased_v IS NULL THEN 'type:purchased_date' END,
    CASE WHEN sold_t IS NOT NULL AND sold_v IS NULL THEN 'type:sold_date' END
  ], lambda x: x IS NOT NULL))) AS reasons
FROM v
"""

ROUTE_SNAPSHOT_FILES_SQL = r"""
SELECT file_name,
       CASE WHEN routed THEN regexp_extract(file_name, '^\[([^\]]+)\]\.\[([^\]]+)\]\.json$', 1) END AS schema_name,
       CASE WHEN routed THEN regexp_extract(file_name, '^\[([^\]]+)\]\.\[([^\]]+)\]\.json$', 2) END AS table_name,
       routed, records
FROM (SELECT file_name, count(*) AS records,
             regexp_full_match(file_name, '.*\.json') AND
             regexp_full_match(file_name, '\[([^\]]+)\]\.\[([^\]]+)\]\.json') AS routed
      FROM snapshot_records GROUP BY file_name)
"""

DELETE_ABSENT_CARS_SQL = f"""
SELECT * FROM cars WHERE car_id IN (
  SELECT CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END
  FROM (SELECT TRY_CAST(json_extract_string(record, '$.car_id') AS DECIMAL(38,10)) AS d
        FROM snapshot_records WHERE file_name = {_CARS_FILE}))
"""

ORPHAN_CAR_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i} AS row_id, car_id FROM {t} "
    f"WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT car_id FROM cars WHERE car_id IS NOT NULL)"
    for t, i in CAR_CHILDREN.items())

OVERLAY_DRIVER_SNAPSHOT_SQL = """
WITH s AS (
  SELECT CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS driver_id, name, user_id
  FROM (SELECT DISTINCT ON (line_no) line_no,
               TRY_CAST(json_extract_string(record, '$.driver_id') AS DECIMAL(38,10)) AS d,
               json_extract_string(record, '$.name') AS name,
               json_extract_string(record, '$.user_id') AS user_id
        FROM snapshot_records WHERE file_name = '[Vehicles].[Drivers].json'))
SELECT driver_id, name, user_id, 'snapshot' AS source FROM s WHERE driver_id IS NOT NULL
UNION ALL
SELECT driver_id, name, user_id, 'table' FROM drivers
WHERE driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM s WHERE driver_id IS NOT NULL)
"""

SNAPSHOT_DUPLICATE_KEYS_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, record,
         regexp_extract(file_name, '^\[([^\]]+)\]\.\[([^\]]+)\]\.json$', 2) AS tbl
  FROM snapshot_records
  WHERE regexp_full_match(file_name, '\[([^\]]+)\]\.\[([^\]]+)\]\.json')),
k AS (
  SELECT file_name, record,
         TRY_CAST(json_extract_string(record, CASE tbl WHEN 'Cars' THEN '$.car_id'
                                                       WHEN 'Drivers' THEN '$.driver_id'
                                                       ELSE '$.term_id' END) AS DECIMAL(38,10)) AS d
  FROM r WHERE tbl IN ('Cars', 'Drivers', 'Terms'))
SELECT file_name, CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS key_value,
       count(*) AS copies, count(DISTINCT record) AS distinct_records
FROM k GROUP BY 1, 2 HAVING count(*) > 1
"""

_CAR_COLS = ", ".join(CAR_COLUMNS)
_STRUCT_NEW = "struct_pack(" + ", ".join(f"{c} := n.{c}" for c in CAR_COLUMNS) + ")"
_STRUCT_OLD = "struct_pack(" + ", ".join(f"{c} := o.{c}" for c in CAR_COLUMNS) + ")"
_NULL_STRUCT = "CAST(NULL AS STRUCT(" + ", ".join(
    f"{f.name} {t}" for f, t in zip(CARS.schema.fields,
                                    ["BIGINT", "BIGINT", "VARCHAR", "VARCHAR", "INTEGER",
                                     "VARCHAR", "DECIMAL(12,2)", "VARCHAR", "TIMESTAMP",
                                     "TIMESTAMP"])) + "))"
_SAME_VALUES = " AND ".join(f"u.{c} IS NOT DISTINCT FROM c.{c}" for c in CAR_COLUMNS
                            if c != "car_id")
_ANY_CHANGE = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in CAR_COLUMNS if c != "car_id")

CARS_CHANGE_FEED_SQL = f"""
WITH rows AS ({CONFORM_CAR_SNAPSHOT_SQL}),
valid AS (SELECT {_CAR_COLS}, min(line_no) AS line_no FROM rows WHERE len(reasons) = 0
          GROUP BY ALL),
conflicts AS (SELECT car_id FROM valid WHERE car_id IS NOT NULL GROUP BY car_id
              HAVING count(*) > 1),
keyed AS (SELECT * FROM valid WHERE car_id IS NOT NULL
          AND car_id NOT IN (SELECT car_id FROM conflicts)),
unkeyed AS (SELECT * FROM valid WHERE car_id IS NULL),
unnamed AS (SELECT * FROM cars WHERE car_id NOT IN (SELECT car_id FROM rows WHERE car_id IS NOT NULL)),
known AS (SELECT min(c.car_id) AS car_id FROM unnamed c JOIN unkeyed u ON {_SAME_VALUES} GROUP BY u.line_no),
fresh AS (SELECT u.* FROM unkeyed u WHERE NOT EXISTS (SELECT 1 FROM unnamed c WHERE {_SAME_VALUES})),
top AS (SELECT coalesce(max(car_id), 0) AS m FROM (SELECT car_id FROM cars UNION ALL
                                                    SELECT car_id FROM rows)),
numbered AS (SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY line_no) AS new_id, *
             FROM fresh),
mentioned AS (SELECT car_id FROM rows WHERE car_id IS NOT NULL UNION SELECT car_id FROM known)
SELECT 'UPDATE' AS action, o.car_id, {_STRUCT_NEW} AS inserted, {_STRUCT_OLD} AS deleted
FROM cars o JOIN keyed n USING (car_id) WHERE {_ANY_CHANGE}
UNION ALL
SELECT 'DELETE', o.car_id, {_NULL_STRUCT}, {_STRUCT_OLD}
FROM cars o WHERE o.car_id NOT IN (SELECT car_id FROM mentioned)
UNION ALL
SELECT 'INSERT', n.car_id, {_STRUCT_NEW}, {_NULL_STRUCT}
FROM keyed n WHERE n.car_id NOT IN (SELECT car_id FROM cars WHERE car_id IS NOT NULL)
UNION ALL
SELECT 'INSERT', n.new_id, struct_pack(car_id := n.new_id, {", ".join(f"{c} := n.{c}" for c in CAR_COLUMNS if c != "car_id")}),
       {_NULL_STRUCT}
FROM numbered n
"""

SYNC_CARS_FROM_SNAPSHOT_SQL = f"""
WITH feed AS ({CARS_CHANGE_FEED_SQL})
SELECT * FROM cars WHERE car_id NOT IN (SELECT car_id FROM feed WHERE action <> 'INSERT')
UNION ALL
SELECT unnest(inserted) FROM feed WHERE action IN ('INSERT', 'UPDATE')
"""

_TEXT = {f.name for f in CARS.schema.fields if isinstance(f.dataType, StringType)}
_SQL_CHANGE = " OR ".join(
    (f"coalesce(lower(rtrim(o.{c}, ' ')) <> lower(rtrim(n.{c}, ' ')), false)" if c in _TEXT
     else f"coalesce(o.{c} <> n.{c}, false)")
    for c in CAR_COLUMNS if c != "car_id")

CARS_CHANGE_FEED_SQL_COMPARE_SQL = CARS_CHANGE_FEED_SQL.replace(
    f"WHERE {_ANY_CHANGE}", f"WHERE {_SQL_CHANGE}")

DRIVERS_CHANGE_FEED_SQL = """
WITH r AS (
  SELECT DISTINCT ON (line_no) line_no,
         json_extract_string(record, '$.driver_id') AS id_t,
         TRY_CAST(json_extract_string(record, '$.driver_id') AS DECIMAL(38,10)) AS id_d,
         json_extract_string(record, '$.name') AS name,
         upper(json_extract_string(record, '$.user_id')) AS user_id
  FROM snapshot_records WHERE file_name = '[Vehicles].[Drivers].json'),
rows AS (
  SELECT line_no, CASE WHEN id_d = floor(id_d) THEN CAST(id_d AS BIGINT) END AS driver_id,
         name, user_id,
         (id_t IS NULL OR id_d IS NULL OR id_d <> floor(id_d) OR name IS NULL
          OR length(name) > 256) AS bad
  FROM r),
valid AS (SELECT DISTINCT driver_id, name, user_id FROM rows WHERE NOT bad),
conflicts AS (SELECT driver_id FROM (SELECT DISTINCT driver_id, name, user_id FROM rows WHERE driver_id IS NOT NULL)
              GROUP BY driver_id HAVING count(*) > 1),
keyed AS (SELECT * FROM valid WHERE driver_id NOT IN (SELECT driver_id FROM conflicts)),
mentioned AS (SELECT driver_id FROM rows WHERE driver_id IS NOT NULL)
SELECT 'UPDATE' AS action, o.driver_id,
       struct_pack(driver_id := n.driver_id, name := n.name, user_id := n.user_id) AS inserted,
       struct_pack(driver_id := o.driver_id, name := o.name, user_id := o.user_id) AS deleted
FROM drivers o JOIN keyed n USING (driver_id)
WHERE o.name IS DISTINCT FROM n.name OR upper(o.user_id) IS DISTINCT FROM n.user_id
UNION ALL
SELECT 'DELETE', o.driver_id, CAST(NULL AS STRUCT(driver_id BIGINT, name VARCHAR, user_id VARCHAR)),
       struct_pack(driver_id := o.driver_id, name := o.name, user_id := o.user_id)
FROM drivers o WHERE o.driver_id NOT IN (SELECT driver_id FROM mentioned)
UNION ALL
SELECT 'INSERT', n.driver_id,
       struct_pack(driver_id := n.driver_id, name := n.name, user_id := n.user_id),
       CAST(NULL AS STRUCT(driver_id BIGINT, name VARCHAR, user_id VARCHAR))
FROM keyed n WHERE n.driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)
"""

UPDATE_CHANGED_CARS_SQL = f"""
WITH feed AS ({CARS_CHANGE_FEED_SQL})
SELECT * FROM cars WHERE car_id NOT IN (SELECT car_id FROM feed WHERE action = 'UPDATE')
UNION ALL
SELECT unnest(inserted) FROM feed WHERE action = 'UPDATE'
"""

INSERT_MISSING_CARS_SQL = f"""
WITH feed AS ({CARS_CHANGE_FEED_SQL})
SELECT * FROM cars
UNION ALL
SELECT unnest(inserted) FROM feed WHERE action = 'INSERT'
"""

ASSIGN_CAR_IDS_SQL = f"""
WITH rows AS ({CONFORM_CAR_SNAPSHOT_SQL}),
unkeyed AS (SELECT min(line_no) AS line_no FROM rows WHERE len(reasons) = 0 AND car_id IS NULL
            GROUP BY {", ".join(c for c in CAR_COLUMNS)}),
top AS (SELECT coalesce(max(car_id), 0) AS m FROM (SELECT car_id FROM cars UNION ALL
                                                    SELECT car_id FROM rows))
SELECT line_no, (SELECT m FROM top) + row_number() OVER (ORDER BY line_no) AS car_id FROM unkeyed
"""

ORPHAN_CAR_DRIVERS_SQL = f"""
WITH synced_cars AS ({SYNC_CARS_FROM_SNAPSHOT_SQL}),
dfeed AS ({DRIVERS_CHANGE_FEED_SQL}),
synced_drivers AS (
  SELECT driver_id FROM drivers
  WHERE driver_id NOT IN (SELECT driver_id FROM dfeed WHERE action <> 'INSERT')
  UNION ALL SELECT inserted.driver_id FROM dfeed WHERE action IN ('INSERT', 'UPDATE'))
SELECT 'current' AS stage, car_id, driver_id FROM cars
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers
                                                   WHERE driver_id IS NOT NULL)
UNION ALL
SELECT 'synced', car_id, driver_id FROM synced_cars
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM synced_drivers
                                                   WHERE driver_id IS NOT NULL)
"""


def sync_tables(spark, targets: dict, records: DataFrame, specs: dict, out: str,
                references: tuple = ()) -> DataFrame:
    """Merge several tables with their snapshot files, then check the final
    state of all of them together and publish only if it is clean.

    ``specs`` maps a table name to its ``TableSpec`` (snapshot file, key,
    declared foreign keys); objects with a NULL key are rejected here.
    ``references`` are extra ``(table_name, frame, column, parent)`` checks of
    tables that are not synced but point into synced ones. When no key repeats
    and no reference fails, all new tables are written and published below
    ``out``, otherwise nothing is. A key may have several columns. Returns
    ``(table_name, action, count)`` rows like ``sync_vehicle_tables``.
    """
    staged, counts = {}, None
    for name, spec in specs.items():
        key = list(spec.key)
        src = validated(conformed_snapshot(records, spec, key_required=True), spec.columns, key)
        classes = _materialized(merge.classify(targets[name], src.keyed, key, spec.columns, protected=src.mentioned))
        staged[name] = merge.merged_rows(classes)
        part = _action_counts(spark, name, merge.change_feed(classes, key[0]), src.quarantine)
        counts = part if counts is None else counts.unionByName(part)

    def count_row(table, action, df):
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(
            F.lit(table).alias("table_name"), F.lit(action).alias("action"), "count")

    checks = []
    for name, spec in specs.items():
        surplus = duplicate_keys(staged[name], spec.key).agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("count"))
        checks.append(surplus.select(F.lit(name).alias("table_name"),
                                     F.lit("DUPLICATE").alias("action"), "count"))
        for column, (parent, parent_column) in spec.foreign_keys.items():
            if parent in staged:
                checks.append(count_row(name, "ORPHAN", orphans(staged[name], staged[parent],
                                                                {column: parent_column})))
    for table, frame, column, parent in references:
        parent_key = specs[parent].key[0]
        checks.append(count_row(table, "ORPHAN", orphans(frame, staged[parent],
                                                         {column: parent_key})))
    problems = checks[0]
    for c in checks[1:]:
        problems = problems.unionByName(c)
    problems = _materialized(problems)
    clean = problems.agg(F.sum("count")).first()[0] == 0
    if clean:
        run = Run(spark, out)
        for name, df in staged.items():
            run.write(df, name)
        run.publish()
    published = spark.createDataFrame([("all", "PUBLISHED", 1 if clean else 0)],
                                      "table_name string, action string, count bigint")
    return counts.unionByName(problems).unionByName(published)

_OTHERS = [c for c in CAR_COLUMNS if c != "car_id"]
_NK = "d.driver_id = {a}.driver_id AND d.fk_make = {a}.fk_make AND d.fk_model = {a}.fk_model " \
      "AND d.year = {a}.year"

MERGE_CARS_ON_NATURAL_KEY_SQL = f"""
WITH rows AS ({CONFORM_CAR_SNAPSHOT_SQL}),
valid AS (SELECT {_CAR_COLS}, min(line_no) AS line_no FROM rows WHERE len(reasons) = 0
          GROUP BY ALL),
k AS (SELECT *, lower(rtrim(make, ' ')) AS fk_make, lower(rtrim(model, ' ')) AS fk_model
      FROM valid),
conflict AS (SELECT driver_id, fk_make, fk_model, year FROM k GROUP BY ALL HAVING count(*) > 1),
good AS (SELECT * FROM k d WHERE NOT EXISTS (SELECT 1 FROM conflict c
                                           WHERE {_NK.format(a="c")})),
held AS (SELECT driver_id, lower(rtrim(make, ' ')) AS fk_make, lower(rtrim(model, ' ')) AS fk_model,
                year FROM rows WHERE len(reasons) > 0
         UNION ALL SELECT * FROM conflict),
t AS (SELECT *, lower(rtrim(make, ' ')) AS fk_make, lower(rtrim(model, ' ')) AS fk_model FROM cars),
matched AS (SELECT t.car_id, {", ".join(f"g.{c}" for c in _OTHERS)}
            FROM t JOIN good g ON t.driver_id = g.driver_id AND t.fk_make = g.fk_make
                               AND t.fk_model = g.fk_model AND t.year = g.year),
kept AS (SELECT {_CAR_COLS} FROM t d
         WHERE NOT EXISTS (SELECT 1 FROM good g WHERE {_NK.format(a="g")})
           AND EXISTS (SELECT 1 FROM held h WHERE {_NK.format(a="h")})),
ins AS (SELECT g.* FROM good g WHERE NOT EXISTS (
          SELECT 1 FROM t d WHERE {_NK.format(a="g")})),
firsts AS (SELECT car_id, min(line_no) AS first_line FROM ins WHERE car_id IS NOT NULL
           GROUP BY car_id),
marked AS (SELECT i.*, (i.car_id IS NOT NULL AND i.car_id NOT IN (SELECT car_id FROM cars)
                        AND i.line_no = f.first_line) AS own
           FROM ins i LEFT JOIN firsts f USING (car_id)),
top AS (SELECT coalesce(max(car_id), 0) AS m FROM (SELECT car_id FROM cars UNION ALL
                                                    SELECT car_id FROM rows))
SELECT * FROM matched
UNION ALL SELECT * FROM kept
UNION ALL SELECT {_CAR_COLS} FROM marked WHERE own
UNION ALL SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY line_no) AS car_id,
                 {", ".join(_OTHERS)}
          FROM marked WHERE NOT own
"""
