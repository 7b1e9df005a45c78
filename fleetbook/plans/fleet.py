"""Per-car and per-driver views of the fleet: service history text, purchase
order of a driver's cars, and the expected fuel economy model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.functions import money
from fleetbook.operators.relational import ordered_concat
from fleetbook.operators.scan import dense_rank


def car_service_history_text(other_services: DataFrame) -> DataFrame:
    """Per car: its service items joined with ', ' in date then id order."""
    text = ordered_concat(other_services, ["car_id"], "item", ", ", ["date", "other_service_id"],
                          "items")
    counts = other_services.groupBy("car_id").agg(F.count(F.lit(1)).alias("services"))
    return text.join(counts, "car_id")


def driver_car_purchase_rank(cars: DataFrame) -> DataFrame:
    """Dense rank of purchase date within each driver's cars, NULL dates first.

    Built from skew-safe scans rather than a window per driver, so a driver
    with a large share of all cars is still split across tasks."""
    base = cars.select("car_id", "driver_id", "purchased_date")
    ranked = dense_rank(base, ["driver_id"], "purchased_date", "car_id", "purchase_rank")
    return ranked.select("car_id", "driver_id", "purchase_rank")


def _economy(fill_ups: DataFrame) -> DataFrame:
    usable = fill_ups.where((F.col("gallons") > 0) & (F.col("tank_miles") > 0))
    return usable.select("fill_up_id", "car_id", "date",
                         money.fuel_economy("tank_miles", "gallons").cast("double").alias("mpg"))


def shrinkage_weight(econ: DataFrame, group: str = "car_id") -> float:
    """Empirical-Bayes prior weight: within-group variance over the variance of
    true group means (between-group variance less sampling noise). Large
    when groups hardly differ, small when they clearly do."""
    per = econ.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg("mpg").alias("m"),
                                  F.var_samp("mpg").alias("v"))
    stats = per.where(F.col("n") > 1).agg(
        (F.sum((F.col("n") - 1) * F.col("v")) / F.sum(F.col("n") - 1)).alias("within"),
        F.var_samp("m").alias("spread"), F.avg(1.0 / F.col("n")).alias("inv_n")).first()
    if stats is None or stats.within is None or stats.spread is None:
        return 0.0
    between = stats.spread - stats.within * stats.inv_n
    if between <= 0:
        return float("inf")
    return stats.within / between


def fit_expected_economy(fill_ups: DataFrame, cars: DataFrame, prior_weight: float | None = None,
                         accuracy: int = 1000) -> DataFrame:
    """Expected miles per gallon per car.

    The car's median economy, shrunk towards the median of its make and
    model with the weight of ``prior_weight`` fill-ups; by default the
    weight is estimated from the data (see ``shrinkage_weight``), so cars
    with a short or noisy history lean on similar cars. Medians come from
    mergeable quantile sketches, so a car with a tenth of all fill-ups costs
    no more than any other group.
    """
    econ = _economy(fill_ups).join(cars.select("car_id", "make", "model"), "car_id", "left")
    k = shrinkage_weight(econ) if prior_weight is None else prior_weight
    per_car = econ.groupBy("car_id", "make", "model").agg(
        F.percentile_approx("mpg", 0.5, accuracy).alias("car_median"),
        F.count(F.lit(1)).alias("n"))
    per_model = econ.groupBy("make", "model").agg(
        F.percentile_approx("mpg", 0.5, accuracy).alias("model_median"))
    overall = econ.agg(F.percentile_approx("mpg", 0.5, accuracy)).first()[0]
    j = per_car.join(per_model, ["make", "model"], "left")
    prior = F.coalesce(F.col("model_median"), F.lit(overall))
    if math.isinf(k):
        expected = prior
    else:
        expected = (F.col("n") * F.col("car_median") + F.lit(k) * prior) / \
            (F.col("n") + F.lit(k))
    return j.select("car_id", expected.cast("double").alias("expected_mpg"),
                    F.col("n").alias("history"))


def flag_low_economy(fill_ups: DataFrame, model: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Every usable fill-up with its car's expected economy; flagged when
    more than ``tolerance`` below it."""
    econ = _economy(fill_ups).join(model, "car_id", "left")
    ratio = F.col("mpg") / F.col("expected_mpg")
    return econ.select("fill_up_id", "car_id", "date", "mpg", "expected_mpg",
                       ratio.alias("ratio"),
                       F.coalesce(ratio < F.lit(1.0 - tolerance), F.lit(False)).alias("flagged"))


def expected_fuel_economy_model(fill_ups: DataFrame, cars: DataFrame) -> DataFrame:
    return flag_low_economy(fill_ups, fit_expected_economy(fill_ups, cars))


CAR_SERVICE_HISTORY_TEXT_SQL = """
SELECT car_id, string_agg(item, ', ' ORDER BY date, other_service_id) AS items,
       count(*) AS services
FROM other_services GROUP BY car_id
"""

DRIVER_CAR_PURCHASE_RANK_SQL = """
SELECT car_id, driver_id,
       CAST(dense_rank() OVER (PARTITION BY driver_id ORDER BY purchased_date NULLS FIRST)
            AS INTEGER) AS purchase_rank
FROM cars
"""
