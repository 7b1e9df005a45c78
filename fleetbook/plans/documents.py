"""Nested documents: per-driver fleet XML, per-invoice XML and per-driver
JSON.

A fleet or invoice document can hold millions of child elements (one car
carries a tenth of all fill-ups), so it is never built as one value in one
task. It is made of *element rows*: one row per XML element, with the document
key and an ordering key. ``write_documents`` numbers them into the lines of each
document and writes all documents in order, so that a huge one is spread over
many files and a small one is found by its key. Totals are computed by
aggregation, never by collecting the children.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbook.functions import money
from fleetbook.functions.text import json_ready
from fleetbook.operators.numbering import global_row_number
from fleetbook.plans.hours import hours_column
from fleetbook.runs import Run, latest
from fleetbook.sources.export import attributes, xml_element

# Element names and attribute names of the fleet document, in document order.
DRIVER_ATTRS = [("driver_id", "id"), ("name", "name")]
CAR_ATTRS = [("car_id", "id"), ("make", "make"), ("model", "model"), ("sub_model", "sub-model"),
             ("starting_miles", "starting-miles"), ("notes", "notes"),
             ("purchased_date", "purchase-date")]
FILL_UP_ATTRS = [("fill_up_id", "id"), ("date", "date"), ("gallons", "gallons"),
                 ("octane", "octane"), ("tank_miles", "tank-miles"),
                 ("total_miles", "total-miles"), ("station", "station"), ("notes", "notes"),
                 ("miles_per_gallon", "miles-per-gallon")]
OIL_ATTRS = [("oil_change_id", "id"), ("date", "date"), ("change_miles", "change-miles"),
             ("oil_brand", "oil-brand"), ("filter_brand", "filter-brand"),
             ("location", "location"), ("notes", "notes")]
SERVICE_ATTRS = [("other_service_id", "id"), ("date", "date"), ("miles", "miles"),
                 ("item", "item"), ("location", "location"), ("notes", "note")]
TIRE_ATTRS = [("tire_id", "id"), ("date", "date"), ("miles", "miles"), ("make", "make"),
              ("model", "model"), ("quantity", "quantity"),
              ("warranty_months", "warranty-months"), ("warranty_miles", "warranty-miles"),
              ("note", "note"), ("expire_date", "expire-date"), ("expire_miles", "expire-miles")]

OPEN, BODY, CLOSE = 0, 1, 2


def _element_rows(df: DataFrame, doc: Column, position: int, group: Column, section: int,
                  item: Column, xml: Column) -> DataFrame:
    return df.select(doc.cast("bigint").alias("doc_id"), F.lit(position).alias("position"),
                     group.cast("bigint").alias("group_id"), F.lit(section).alias("section"),
                     item.cast("bigint").alias("item_id"), xml.alias("xml"))


def _children(df: DataFrame, attrs, tag: str, car_driver: DataFrame, section: int,
              id_col: str) -> DataFrame:
    j = df.join(car_driver, "car_id")
    sel = j.select("driver_id", "car_id", *[c for c, _ in attrs if c != "car_id"])
    xml = xml_element(tag, attributes(sel.select(*[c for c, _ in attrs]), attrs, breaks=True))
    return _element_rows(sel, F.col("driver_id"), BODY, F.col("car_id"), section,
                         F.col(id_col), xml)


def fleet_document_elements(drivers: DataFrame, cars: DataFrame, fill_ups: DataFrame,
                            oil_changes: DataFrame, other_services: DataFrame,
                            tires: DataFrame) -> DataFrame:
    """Element rows of one ``<driver>`` document per driver: cars, then each
    car's fill-ups, oil changes, other services and tires by id."""
    drv = drivers.select(*[c for c, _ in DRIVER_ATTRS])
    d_open = _element_rows(drv, F.col("driver_id"), OPEN, F.lit(None), 0, F.lit(None),
                           xml_element("driver", attributes(drv, DRIVER_ATTRS, breaks=True), empty=False))
    d_close = _element_rows(drv, F.col("driver_id"), CLOSE, F.lit(None), 0, F.lit(None),
                            F.lit("</driver>"))
    car_cols = cars.select("driver_id", *[c for c, _ in CAR_ATTRS])
    car_attr_df = car_cols.select(*[c for c, _ in CAR_ATTRS])
    c_open = _element_rows(car_cols, F.col("driver_id"), BODY, F.col("car_id"), 0, F.lit(None),
                           xml_element("car", attributes(car_attr_df, CAR_ATTRS, breaks=True), empty=False))
    c_close = _element_rows(car_cols, F.col("driver_id"), BODY, F.col("car_id"), 9, F.lit(None),
                            F.lit("</car>"))
    car_driver = cars.select("car_id", "driver_id")
    fu = fill_ups.withColumn("miles_per_gallon", money.fuel_economy("tank_miles", "gallons"))
    ti = tires.withColumns({
        "expire_date": money.add_months_keep_time("date", "warranty_months"),
        "expire_miles": (F.col("miles") + F.col("warranty_miles")).cast("decimal(15,4)")})
    parts = [d_open, c_open,
             _children(fu, FILL_UP_ATTRS, "fill-up", car_driver, 1, "fill_up_id"),
             _children(oil_changes, OIL_ATTRS, "oil-changes", car_driver, 2, "oil_change_id"),
             _children(other_services, SERVICE_ATTRS, "other-services", car_driver, 3,
                       "other_service_id"),
             _children(ti, TIRE_ATTRS, "tires", car_driver, 4, "tire_id"),
             c_close, d_close]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def document_order() -> list[Column]:
    return [F.col("doc_id"), F.col("position"), F.col("group_id").asc_nulls_first(),
            F.col("section"), F.col("item_id").asc_nulls_first()]


def document_lines(elements: DataFrame, key: str) -> DataFrame:
    """``(key, line_no, line)``: the lines of every document, numbered from 1.

    All lines are numbered at once, in order of their documents, and count from
    the first one of their document, so no document has to fit in one task."""
    numbered = global_row_number(elements, document_order(), "_fb_n").select("doc_id", "_fb_n", "xml")
    first = numbered.groupBy("doc_id").agg(F.min("_fb_n").alias("_fb_first"))
    return numbered.join(first, "doc_id").select(
        F.col("doc_id").alias(key), (F.col("_fb_n") - F.col("_fb_first") + 1).alias("line_no"), F.col("xml").alias("line"))


def write_documents(spark: SparkSession, elements: DataFrame, key: str, out: str) -> DataFrame:
    """Write the lines of all documents in order and publish them below ``out``.

    Files hold ranges of the documents, so a reader that asks for one by its
    key opens only the files that have it (see ``read_document``)."""
    run = Run(spark, out)
    lines = document_lines(elements, key)
    run.write(lines.repartitionByRange(key, "line_no").sortWithinPartitions(key, "line_no"), "documents")
    run.publish()
    return run.read("documents")


def read_document(spark: SparkSession, out: str, key: str, value: int) -> DataFrame:
    """The lines of one written document, in order."""
    lines = spark.read.parquet(latest(spark, out)["folder"] + "/documents")
    return lines.where(F.col(key) == value).orderBy("line_no").select("line")


def assemble_documents(elements: DataFrame) -> DataFrame:
    """``(doc_id, xml)`` with each document as one string, for documents known
    to be small; a large document should be written with ``write_documents``."""
    packed = elements.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        "position", F.coalesce("group_id", F.lit(-1)).alias("g"), "section",
        F.coalesce("item_id", F.lit(-1)).alias("i"), "xml"))).alias("_fb_e"))
    return packed.select("doc_id", F.array_join(F.transform("_fb_e", lambda e: e["xml"]), "")
                         .alias("xml"))


# ---------------------------------------------------------------- invoices

# Element names and attribute names of the invoice document, in document order.
INVOICE_ATTRS = [("invoice_id", "id"), ("notes", "notes"), ("invoice_date", "date-invoice"), ("due_date", "date-due"),
                 ("terms_and_conditions", "terms-conditions"), ("invoice_number", "invoice-number")]
CUSTOMER_ATTRS = [("customer_id", "id"), ("company_name", "name-company"), ("first_name", "name-first"),
                  ("last_name", "name-last"), ("address1", "address1"), ("address2", "address2"), ("city", "city"),
                  ("state", "state"), ("postal_code", "postal"), ("country", "country"),
                  ("accounting_email", "email-accounting"), ("contract_email", "email"), ("phone", "phone"),
                  ("customer_notes", "note")]
TERMS_ATTRS = [("terms_id", "id"), ("terms_name", "name"), ("terms_details", "details")]
LINE_TOTALS = [("extended", "extended-amount"), ("tax", "tax-amount"), ("total", "line-total")]
LINE_ATTRS = [("line_item_id", "id"), ("description", "description"), ("quantity", "quantity"),
              ("unit_price", "unit-price"), ("tax_rate", "tax-rate"), *LINE_TOTALS]
TIME_TOTALS = [("hours", "hours"), ("cost", "cost")]
TRACKED_ATTRS = [("time_log_id", "id"), ("date", "date"), ("hours", "hours"), ("project_name", "project"),
                 ("hourly_rate", "project-rate"), ("cost", "cost")]


def invoice_document_elements(invoices: DataFrame, lines: DataFrame, time_logs: DataFrame,
                              projects: DataFrame, scale: int = 2) -> DataFrame:
    """Element rows of one ``<invoice>`` per invoice: the customer, the terms,
    the lines with their total, and the tracked time at the project's hourly
    rate with its total. Both totals are there even without anything to add up.
    Amounts are rounded to ``scale`` places, totals after they are summed."""
    amount = f"decimal(18,{scale})"

    def rounded(df: DataFrame, names) -> DataFrame:
        return df.withColumns({c: F.col(c).cast(amount) for c, _ in names})

    def elements(df: DataFrame, tag: str, attrs, group: int, item: Column) -> DataFrame:
        text = xml_element(tag, attributes(df.select(*[c for c, _ in attrs]), attrs, breaks=True))
        return _element_rows(df, F.col("invoice_id"), BODY, F.lit(group), 0, item, text)

    none, known = F.lit(None), invoices.select("invoice_id")
    extended = F.col("quantity") * F.col("unit_price")
    goods = lines.join(known, "invoice_id").withColumns({
        "extended": extended.cast("decimal(38,12)"), "tax": (extended * F.col("tax_rate")).cast("decimal(38,12)")})
    goods = goods.withColumn("total", (F.col("extended") + F.coalesce("tax", F.lit(0))).cast("decimal(38,12)"))
    time = (time_logs.join(known, "invoice_id").join(
        projects.select("project_id", F.col("name").alias("project_name"), "hourly_rate"), "project_id", "left")
        .withColumn("hours", hours_column().cast("decimal(20,10)"))
        .withColumn("cost", (F.col("hours") * F.col("hourly_rate")).cast("decimal(38,12)")))

    def totals(df: DataFrame, names) -> DataFrame:
        sums = df.groupBy("invoice_id").agg(*[F.sum(c).alias(c) for c, _ in names])
        return rounded(known.join(sums, "invoice_id", "left"), names)

    head = invoices.select(*[c for c, _ in INVOICE_ATTRS])
    parts = [
        _element_rows(head, F.col("invoice_id"), OPEN, none, 0, none,
                      xml_element("invoice", attributes(head, INVOICE_ATTRS, breaks=True), empty=False)),
        elements(invoices, "customer", CUSTOMER_ATTRS, 1, none),
        elements(invoices, "terms", TERMS_ATTRS, 2, none),
        elements(rounded(goods, LINE_TOTALS), "line-item", LINE_ATTRS, 3, F.col("line_item_id")),
        elements(totals(goods, LINE_TOTALS), "line-item-total", LINE_TOTALS, 4, none),
        elements(rounded(time, TIME_TOTALS), "tracked-time", TRACKED_ATTRS, 5, F.col("time_log_id")),
        elements(totals(time, TIME_TOTALS), "tracked-time-total", TIME_TOTALS, 6, none),
        _element_rows(known, F.col("invoice_id"), CLOSE, none, 0, none, F.lit("</invoice>"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- JSON

def driver_cars_json(drivers: DataFrame, cars: DataFrame) -> DataFrame:
    """One JSON object per driver with the driver's cars in ascending id;
    NULL properties are omitted and a driver without cars has no ``cars``."""
    car_fields = ["car_id", "make", "model", "year", "sub_model"]
    per_driver = cars.groupBy("driver_id").agg(
        F.sort_array(F.collect_list(F.struct(*car_fields))).alias("cars"))
    j = drivers.select("driver_id", "name", "user_id").join(per_driver, "driver_id", "left")
    return j.select("driver_id", F.to_json(F.struct("driver_id", "name", "user_id", "cars"))
                    .alias("json"))


def rows_as_json(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    ready = json_ready(df, columns)
    return ready.select(F.col(key), F.to_json(F.struct(*ready.columns)).alias("json"))


def nested_json(parent: DataFrame, key: str, children: dict, parent_columns=None) -> DataFrame:
    """``(key, json)`` with each child table attached as an ordered array.

    ``children`` maps a property name to ``(frame, order columns, columns)``
    where the frame carries ``key``. Each child table is aggregated on its
    own before the join, so several children never multiply; an empty child
    array is omitted. For a child set too large for one value, write element
    rows instead (see ``fleet_document_elements``).
    """
    from fleetbook.operators.relational import nest
    out = parent.select(*(parent_columns or parent.columns))
    names = list(out.columns)
    for name, (child, order, columns) in children.items():
        out = nest(out, json_ready(child.select(key, *dict.fromkeys([*order, *columns]))),
                   key, name, order, columns)
        names.append(name)
    return out.select(F.col(key), F.to_json(F.struct(*names)).alias("json"))
