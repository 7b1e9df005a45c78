"""Fill-up analysis: monthly economy, station prices and volumes, odometer
checks, duplicate entries, sketches and an expected-economy model.

Fill-ups name their station by text. A fill-up matches every station whose
name equals the text ignoring letter case and trailing spaces (accents
count), through an equi-join on the folded name plus the collated
equality; the stations table is small and fixed, so the planner broadcasts
it by its measured size and the fill-ups are never shuffled for the match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.functions import money
from fleetbook.functions.text import folded, name_match
from fleetbook.operators.graph import connected_components
from fleetbook.operators.nearest import nearest_names
from fleetbook.operators.numbering import global_row_number
from fleetbook.operators.scan import previous_row


def _matched(fill_ups: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    st = stations.select("station_id", F.col("name").alias("station_name"), "address1",
                         "city", "state", "zip_code")
    return fill_ups.join(st, name_match(fill_ups["station"], st["station_name"]), how)


def fuel_economy_by_month(fill_ups: DataFrame) -> DataFrame:
    g = fill_ups.groupBy("car_id", F.year("date").alias("year"), F.month("date").alias("month"))
    out = g.agg(F.count(F.lit(1)).alias("fill_ups"), F.sum("gallons").alias("gallons"),
                F.sum("tank_miles").alias("tank_miles"),
                F.sum(money.fuel_cost("cost_per_gallon", "gallons")).alias("spend"))
    mpg = F.when(F.col("gallons") == 0, F.lit(None)).otherwise(
        F.round(F.col("tank_miles") / F.col("gallons"), 4)).cast("decimal(24,4)")
    return out.withColumn("mpg", mpg)


def station_price_summary(fill_ups: DataFrame, stations: DataFrame) -> DataFrame:
    m = _matched(fill_ups, stations)
    out = m.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("fill_ups"), F.sum("gallons").alias("gallons"),
        F.min("cost_per_gallon").alias("min_price"), F.max("cost_per_gallon").alias("max_price"),
        F.sum(money.fuel_cost("cost_per_gallon", "gallons")).alias("_fb_spend"))
    avg = F.when(F.col("gallons") == 0, F.lit(None)).otherwise(
        F.col("_fb_spend").cast("double") / F.col("gallons").cast("double"))
    return out.withColumn("avg_price", avg).drop("_fb_spend")


def top_stations_by_volume(fill_ups: DataFrame, stations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stations with the most gallons; ties go to the smaller id.
    ``orderBy().limit()`` keeps a top-k per task, never a full sort."""
    per = _matched(fill_ups, stations).groupBy("station_id").agg(
        F.sum("gallons").alias("gallons"), F.count(F.lit(1)).alias("fill_ups"))
    top = per.orderBy(F.col("gallons").desc(), F.col("station_id")).limit(k)
    # At most k rows: a single ordered window over them is bounded.
    w = Window.orderBy(F.col("gallons").desc(), F.col("station_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "station_id",
                      "gallons", "fill_ups")


def fill_up_locations(fill_ups: DataFrame, stations: DataFrame, cars: DataFrame) -> DataFrame:
    """Every fill-up of a known car with its station(s), numbered by date,
    fill-up id and station id (NULL first)."""
    fu = fill_ups.join(cars.select("car_id", "driver_id", F.col("year").alias("car_year"),
                                   "make", "model"), "car_id", "inner")
    m = _matched(fu, stations, "left")
    rows = m.select("station_id", "fill_up_id", "car_id", "driver_id",
                    F.coalesce(F.col("station_name"), F.col("station")).alias("station"),
                    "address1", "city", "state", "zip_code", "tank_miles", "date",
                    F.col("car_year").alias("year"), "make", "model")
    order = [F.col("date"), F.col("fill_up_id"), F.col("station_id").asc_nulls_first()]
    return global_row_number(rows, order, "order_number")


def odometer_regressions(fill_ups: DataFrame) -> DataFrame:
    """Fill-ups reading lower than the car's previous fill-up (by date, id).

    One car holds about a tenth of all fill-ups, so the predecessor comes from
    a lag over range partitions rather than a window per car."""
    base = fill_ups.select("fill_up_id", "car_id", "date", "total_miles")
    prev = previous_row(base, ["car_id"], [F.col("date"), F.col("fill_up_id")],
                        ["fill_up_id", "total_miles"])
    prev = prev.withColumnRenamed("previous_total_miles", "previous_miles")
    return prev.where(F.col("total_miles") < F.col("previous_miles")).select(
        "fill_up_id", "car_id", "date", "total_miles", "previous_fill_up_id", "previous_miles",
        (F.col("previous_miles") - F.col("total_miles")).cast("decimal(15,4)")
        .alias("miles_drop"))


def duplicate_fill_up_entries(fill_ups: DataFrame) -> DataFrame:
    keys = ["car_id", "date", "gallons", "cost_per_gallon", "total_miles"]
    g = fill_ups.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"),
                                    F.sort_array(F.collect_list("fill_up_id")).alias("fill_up_ids"),
                                    F.min("fill_up_id").alias("keep_id"))
    return g.where("copies > 1")


def approx_distinct_stations_per_car(fill_ups: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct station texts per car from a mergeable HLL sketch (relative
    error about 1%; small counts are exact in the sketch's list mode)."""
    return fill_ups.groupBy("car_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(folded("station"), lg_k)).alias("stations"))


def approx_fuel_price_quantiles(fill_ups: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile price per month; each is a price that
    occurs, within 1/accuracy of the exact rank."""
    g = fill_ups.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("fill_ups"),
        F.percentile_approx("cost_per_gallon", [0.5, 0.9], accuracy).alias("_fb_q"))
    return g.select("year", "month", "fill_ups", F.col("_fb_q")[0].alias("p50"),
                    F.col("_fb_q")[1].alias("p90"))


def station_alias_groups(stations: DataFrame) -> DataFrame:
    """Stations connected through equal names or equal address and zip code.

    Links are stars — every member of a name or address group to the group's
    smallest id — so a large group adds one edge per member, not all pairs.
    """
    s = stations.select("station_id", folded("name").alias("_fb_name"),
                        F.when(F.col("address1").isNotNull() & F.col("zip_code").isNotNull(),
                               F.concat_ws("\u0001", folded("address1"), folded("zip_code")))
                        .alias("_fb_addr"))
    edges = None
    for key in ("_fb_name", "_fb_addr"):
        keyed = s.where(F.col(key).isNotNull())
        hub = keyed.groupBy(key).agg(F.min("station_id").alias("dst"))
        e = keyed.join(hub, key).select(F.col("station_id").alias("src"), "dst")
        edges = e if edges is None else edges.unionByName(e)
    comp = connected_components(s.select("station_id"), edges, node="station_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select("station_id",
                                                 F.col("component").alias("group_id"),
                                                 "group_size")


FUEL_ECONOMY_BY_MONTH_SQL = """
SELECT car_id, year(date) AS year, month(date) AS month, count(*) AS fill_ups,
       sum(gallons) AS gallons, sum(tank_miles) AS tank_miles,
       sum(CAST(cost_per_gallon * gallons AS DECIMAL(14,4))) AS spend,
       CASE WHEN sum(gallons) = 0 THEN NULL
            ELSE CAST(round(CAST(sum(tank_miles) AS DECIMAL(38,10)) / sum(gallons), 4) AS DECIMAL(24,4)) END AS mpg
FROM fill_ups GROUP BY 1, 2, 3
"""

_MATCH_SQL = "lower(rtrim(f.station, ' ')) = lower(rtrim(s.name, ' '))"

STATION_PRICE_SUMMARY_SQL = f"""
SELECT s.station_id, year(f.date) AS year, month(f.date) AS month, count(*) AS fill_ups,
       sum(f.gallons) AS gallons, min(f.cost_per_gallon) AS min_price,
       max(f.cost_per_gallon) AS max_price,
       CASE WHEN sum(f.gallons) = 0 THEN NULL
            ELSE CAST(sum(CAST(f.cost_per_gallon * f.gallons AS DECIMAL(14,4))) AS DOUBLE)
                 / CAST(sum(f.gallons) AS DOUBLE) END AS avg_price
FROM fill_ups f JOIN stations s ON {_MATCH_SQL}
GROUP BY 1, 2, 3
"""

TOP_STATIONS_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gallons DESC, station_id) AS INTEGER) AS rank,
       station_id, gallons, fill_ups
FROM (SELECT s.station_id, sum(f.gallons) AS gallons, count(*) AS fill_ups
      FROM fill_ups f JOIN stations s ON {_MATCH_SQL} GROUP BY 1)
ORDER BY gallons DESC, station_id LIMIT 20
"""

FILL_UP_LOCATIONS_SQL = f"""
SELECT s.station_id, f.fill_up_id, f.car_id, c.driver_id, coalesce(s.name, f.station) AS station,
       s.address1, s.city, s.state, s.zip_code, f.tank_miles, f.date, c.year, c.make, c.model,
       row_number() OVER (ORDER BY f.date, f.fill_up_id, s.station_id NULLS FIRST) AS order_number
FROM fill_ups f JOIN cars c ON c.car_id = f.car_id
LEFT JOIN stations s ON {_MATCH_SQL}
"""

ODOMETER_REGRESSIONS_SQL = """
SELECT * FROM (
  SELECT fill_up_id, car_id, date, total_miles,
         lag(fill_up_id) OVER w AS previous_fill_up_id, lag(total_miles) OVER w AS previous_miles,
         CAST(lag(total_miles) OVER w - total_miles AS DECIMAL(15,4)) AS miles_drop
  FROM fill_ups WINDOW w AS (PARTITION BY car_id ORDER BY date, fill_up_id))
WHERE total_miles < previous_miles
"""

DUPLICATE_FILL_UP_ENTRIES_SQL = """
SELECT car_id, date, gallons, cost_per_gallon, total_miles, count(*) AS copies,
       list_sort(list(fill_up_id)) AS fill_up_ids, min(fill_up_id) AS keep_id
FROM fill_ups GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
"""


def unmatched_station_names(fill_ups: DataFrame, stations: DataFrame) -> DataFrame:
    """Fill-up station texts that match no station under the name rule, with
    how many fill-ups use each and when: the names to fix or add to stations.
    Texts are grouped as written after trimming trailing spaces."""
    st = stations.select(F.col("name").alias("station_name"))
    missing = fill_ups.join(st, name_match(fill_ups["station"], st["station_name"]), "left_anti")
    return missing.groupBy(F.rtrim("station").alias("station")).agg(
        F.count(F.lit(1)).alias("fill_ups"), F.count_distinct("car_id").alias("cars"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def suggest_station_names(fill_ups: DataFrame, stations: DataFrame, max_distance: int = 2) -> DataFrame:
    """For every fill-up text that names no station, the station name that was
    probably meant: the nearest by edits of single characters, at most
    ``max_distance`` away. Case and trailing spaces don't matter."""
    def key(column):
        return F.lower(F.rtrim(column))
    names = stations.select("name", key("name").alias("key"))
    unknown = (fill_ups.groupBy(key("station").alias("text")).agg(F.count(F.lit(1)).alias("fill_ups"))
               .join(names.select(F.col("key").alias("text")), "text", "left_anti"))
    found = nearest_names(unknown, names, max_distance)
    return unknown.join(found, "text", "left").select(
        F.col("text").alias("station"), "fill_ups", F.col("name").alias("suggestion"), "distance")


UNMATCHED_STATION_NAMES_SQL = f"""
SELECT rtrim(f.station, ' ') AS station, count(*) AS fill_ups, count(DISTINCT f.car_id) AS cars,
       min(f.date) AS first_date, max(f.date) AS last_date
FROM fill_ups f
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE {_MATCH_SQL})
GROUP BY 1
"""

STATION_ALIAS_GROUPS_SQL = """
WITH RECURSIVE s AS (
  SELECT station_id, lower(trim(name)) AS nm,
         CASE WHEN address1 IS NOT NULL AND zip_code IS NOT NULL
              THEN lower(trim(address1)) || chr(1) || lower(trim(zip_code)) END AS ad
  FROM stations),
hub AS (
  SELECT s.station_id AS a, h.m AS b FROM s
  JOIN (SELECT nm, min(station_id) AS m FROM s WHERE nm IS NOT NULL GROUP BY nm) h USING (nm)
  UNION ALL
  SELECT s.station_id, h.m FROM s
  JOIN (SELECT ad, min(station_id) AS m FROM s WHERE ad IS NOT NULL GROUP BY ad) h USING (ad)),
edges AS (SELECT a, b FROM hub UNION SELECT b, a FROM hub),
reach(src, dst) AS (
  SELECT station_id, station_id FROM stations
  UNION
  SELECT r.src, e.b FROM reach r JOIN edges e ON e.a = r.dst)
SELECT src AS station_id, min(dst) AS group_id, count(*) AS group_size FROM reach GROUP BY src
"""
