"""Entry points: one function per job, taking ``(spark, folder)``.

``folder`` holds one Parquet file per table (``cars.parquet``, ...). Each
function reads the tables it needs and returns the job's result DataFrame;
jobs that must write (exports, syncs, posting, streams) write below a fresh
folder under the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetbook.plans import backup, billing, costs, documents, fleet, fuel, hours, invoices, loans, sync
from fleetbook.session import fresh_folder
from fleetbook.sources import export, snapshot
from fleetbook.streaming import jobs as streams
from fleetbook.tables import BUSINESS_TABLES, CAR_CHILDREN, TABLE_SCHEMAS, read_table

# Day of the report on what customers owe.
RECEIVABLES_DAY = dt.date(2016, 12, 31)
# Reference instant of the warranty report: the last day covered by the data.
WARRANTY_ASOF = dt.datetime(2016, 12, 31, 23, 59, 59)


def _reader(spark: SparkSession, folder: str):
    def read(name: str) -> DataFrame:
        return read_table(spark, folder, name)
    return read


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    t = _reader(spark, folder)
    return costs.cost_ledger(t("car_payments"), t("oil_changes"), t("fill_ups"),
                             t("other_services"), t("tires"))


# ---------------------------------------------------------------- costs

def fill_up_costs(spark, folder):
    """Cost and fuel economy of every fill-up (0 economy for zero gallons)."""
    return costs.fill_up_costs(read_table(spark, folder, "fill_ups"))


def oil_change_costs(spark, folder):
    """Taxed total of every oil change; missing parts and rate count as 0."""
    return costs.oil_change_costs(read_table(spark, folder, "oil_changes"))


def other_service_costs(spark, folder):
    """Taxed cost of every other service."""
    return costs.other_service_costs(read_table(spark, folder, "other_services"))


def tire_costs_and_warranty(spark, folder):
    """Taxed cost of every tire purchase and when its warranty ends by date and miles."""
    return costs.tire_costs_and_warranty(read_table(spark, folder, "tires"))


def maintenance_completion_flags(spark, folder):
    """Whether each maintenance schedule is complete."""
    return costs.maintenance_completion_flags(read_table(spark, folder, "maintenance_schedules"))


def cost_ledger(spark, folder):
    """All vehicle costs as one ledger of dated amounts with odometer readings."""
    return _ledger(spark, folder)


def cost_breakdown(spark, folder):
    """Per car, cost by source and in total, in cents."""
    return costs.cost_breakdown(_ledger(spark, folder))


def cost_rollup(spark, folder):
    """Per car, cost by month, by year and over all time."""
    return costs.cost_rollup(_ledger(spark, folder))


def peak_odometer(spark, folder):
    """Each car's highest odometer reading in its cost records."""
    return costs.peak_odometer(_ledger(spark, folder))


def yearly_cost_summary(spark, folder):
    """Per car and year: cost, odometer, miles driven, change against last year, cost per mile."""
    return costs.yearly_cost_summary(_ledger(spark, folder), read_table(spark, folder, "cars"))


def maintenance_due(spark, folder):
    """Every schedule with the car's odometer and the miles left until it is due."""
    t = _reader(spark, folder)
    return costs.maintenance_due(t("maintenance_schedules"), t("cars"), t("drivers"),
                                 _ledger(spark, folder))


def vehicle_business_use(spark, folder):
    """Per car and year, the business share of miles and the cost it carries."""
    return costs.vehicle_business_use(read_table(spark, folder, "time_logs"),
                                      _ledger(spark, folder))


def monthly_fleet_costs(spark, folder):
    """Fleet cost per month and source, with a total per month."""
    return costs.monthly_fleet_costs(_ledger(spark, folder))


def driver_cost_totals(spark, folder):
    """Per driver: cars, total cost and date range of the costs."""
    t = _reader(spark, folder)
    return costs.driver_cost_totals(t("drivers"), t("cars"), _ledger(spark, folder))


def tire_warranty_status(spark, folder):
    """Warranty state of every tire purchase at a fixed instant."""
    return costs.tire_warranty_status(read_table(spark, folder, "tires"),
                                      _ledger(spark, folder), WARRANTY_ASOF)


# ---------------------------------------------------------------- snapshots and sync

def _children(spark, folder):
    return {t: read_table(spark, folder, t) for t in CAR_CHILDREN}


def conform_car_snapshot(spark, folder):
    """Typed cars snapshot objects with the reasons each breaks the schema."""
    return sync.conform_car_snapshot(read_table(spark, folder, "snapshot_records"))


def cars_change_feed(spark, folder):
    """Dry run of the cars sync: every insert, update and delete with both images."""
    t = _reader(spark, folder)
    return sync.cars_change_feed(t("cars"), t("snapshot_records"))


def cars_change_feed_sql_compare(spark, folder):
    """Cars dry run under the database comparison (NULL and case-only edits are no change)."""
    t = _reader(spark, folder)
    return sync.cars_change_feed(t("cars"), t("snapshot_records"), compare="sql")


def update_changed_cars(spark, folder):
    """Cars with only the snapshot's changes applied."""
    t = _reader(spark, folder)
    return sync.update_changed_cars(t("cars"), t("snapshot_records"))


def insert_missing_cars(spark, folder):
    """Cars plus the snapshot cars the table lacks."""
    t = _reader(spark, folder)
    return sync.insert_missing_cars(t("cars"), t("snapshot_records"))


def delete_absent_cars(spark, folder):
    """Cars that some snapshot object still names."""
    t = _reader(spark, folder)
    return sync.delete_absent_cars(t("cars"), t("snapshot_records"))


def assign_car_ids(spark, folder):
    """New ids for snapshot cars that come without one."""
    t = _reader(spark, folder)
    return sync.assign_car_ids(t("cars"), t("snapshot_records"))


def merge_cars_on_natural_key(spark, folder):
    """Cars synced on (driver, make, model, year) instead of car_id."""
    t = _reader(spark, folder)
    return sync.merge_cars_on_natural_key(t("cars"), t("snapshot_records"))


def drivers_change_feed(spark, folder):
    """Dry run of the drivers sync with both images."""
    t = _reader(spark, folder)
    return sync.drivers_change_feed(t("drivers"), t("snapshot_records"))


def overlay_driver_snapshot(spark, folder):
    """Drivers with snapshot rows replacing every driver id they mention."""
    t = _reader(spark, folder)
    return sync.overlay_driver_snapshot(t("drivers"), t("snapshot_records"))


def orphan_car_references(spark, folder):
    """Rows of car-linked tables whose car does not exist."""
    return sync.orphan_car_references(read_table(spark, folder, "cars"), _children(spark, folder))


def orphan_car_drivers(spark, folder):
    """Cars whose driver does not exist, now and after both syncs."""
    t = _reader(spark, folder)
    return sync.orphan_car_drivers(t("cars"), t("drivers"), t("snapshot_records"))


def car_delete_blockers(spark, folder):
    """Child rows that would block deleting the cars the snapshot drops."""
    t = _reader(spark, folder)
    return sync.car_delete_blockers(t("cars"), t("snapshot_records"), _children(spark, folder))


def route_snapshot_files(spark, folder):
    """Each snapshot file routed to its schema and table, with its record count."""
    return snapshot.route_files(read_table(spark, folder, "snapshot_records"))


def snapshot_duplicate_keys(spark, folder):
    """Key values held by more than one record of a snapshot file."""
    records = read_table(spark, folder, "snapshot_records")
    return sync.snapshot_duplicate_keys(records, snapshot.route_files(records))


# ---------------------------------------------------------------- time logs

def time_log_hours(spark, folder):
    """Worked hours of every time log."""
    return hours.time_log_hours(read_table(spark, folder, "time_logs"))


def time_log_calendar(spark, folder):
    """Every time log with calendar parts and hours."""
    return hours.time_log_calendar(read_table(spark, folder, "time_logs"))


def weekly_timesheets(spark, folder):
    """Weekly hours per weekday per invoice and project, with week totals."""
    return hours.weekly_timesheets(read_table(spark, folder, "time_logs"))


def project_monthly_hours(spark, folder):
    """Hours, miles and billing state of each project per month."""
    return hours.project_monthly_hours(read_table(spark, folder, "time_logs"))


def invoice_time_summary(spark, folder):
    """Tracked time billed on each invoice."""
    return hours.invoice_time_summary(read_table(spark, folder, "time_logs"))


def new_period_headers(spark, folder):
    """Period headers that posting has to create."""
    return hours.new_period_headers(read_table(spark, folder, "time_logs"))


def link_late_logs(spark, folder):
    """Unposted logs linked to period headers that already exist."""
    return hours.link_late_logs(read_table(spark, folder, "time_logs"))


def post_time_periods(spark, folder):
    """Posts into a fresh folder below the checkpoint root and returns the
    posted (time_log_id, reported_time_log_id) pairs read back from it."""
    out = fresh_folder(spark, "posted-periods")
    posted = hours.post_periods(spark, read_table(spark, folder, "time_logs"), out)
    return posted.select("time_log_id", "reported_time_log_id")


# ---------------------------------------------------------------- loans

# Instant of the point-in-time balance report and the fill-in time for
# missing transaction times: both fixed so that reruns agree.
LOAN_ASOF = dt.datetime(2016, 6, 30, 0, 0, 0)
LOAN_DEFAULT_NOW = dt.datetime(2017, 1, 1, 0, 0, 0)
OPEN_ITEMS_ASOF = dt.datetime(2016, 12, 31, 0, 0, 0)


def loan_running_balance(spark, folder):
    """Running balance of every loan account, transaction by transaction."""
    return loans.loan_running_balance(read_table(spark, folder, "loan_transactions"))


def loan_balances_asof(spark, folder):
    """Loan balance of every account at a fixed instant."""
    return loans.loan_balances_asof(read_table(spark, folder, "loan_transactions"), LOAN_ASOF)


def open_loan_items(spark, folder):
    """What is still open of every loan transaction at a fixed instant, and for how long."""
    return loans.open_loan_items(read_table(spark, folder, "loan_transactions"), OPEN_ITEMS_ASOF)


def loan_monthly_statement(spark, folder):
    """Monthly opening, credits, debits and closing per loan account."""
    return loans.loan_monthly_statement(read_table(spark, folder, "loan_transactions"))


def fill_loan_defaults(spark, folder):
    """Loan transactions with declared defaults filled in."""
    return loans.fill_loan_defaults(read_table(spark, folder, "loan_transactions"),
                                    LOAN_DEFAULT_NOW)


def loan_transaction_chains(spark, folder):
    """Root and depth of every chain of related transactions."""
    return loans.loan_transaction_chains(read_table(spark, folder, "loan_transactions"))


# ---------------------------------------------------------------- fuel and fleet

def fuel_economy_by_month(spark, folder):
    """Per car and month: fill-ups, fuel, spend and economy."""
    return fuel.fuel_economy_by_month(read_table(spark, folder, "fill_ups"))


def station_price_summary(spark, folder):
    """Fuel prices per station and month."""
    t = _reader(spark, folder)
    return fuel.station_price_summary(t("fill_ups"), t("stations"))


def top_stations_by_volume(spark, folder):
    """The 20 stations that sold the most fuel."""
    t = _reader(spark, folder)
    return fuel.top_stations_by_volume(t("fill_ups"), t("stations"))


def fill_up_locations(spark, folder):
    """Every fill-up with its station and car, numbered in date order."""
    t = _reader(spark, folder)
    return fuel.fill_up_locations(t("fill_ups"), t("stations"), t("cars"))


def odometer_regressions(spark, folder):
    """Fill-ups reading lower than the car's previous fill-up."""
    return fuel.odometer_regressions(read_table(spark, folder, "fill_ups"))


def duplicate_fill_up_entries(spark, folder):
    """Fill-ups entered more than once under different ids."""
    return fuel.duplicate_fill_up_entries(read_table(spark, folder, "fill_ups"))


def approx_distinct_stations_per_car(spark, folder):
    """Sketch estimate of the stations each car has used."""
    return fuel.approx_distinct_stations_per_car(read_table(spark, folder, "fill_ups"))


def approx_fuel_price_quantiles(spark, folder):
    """Approximate median and 90th percentile fuel price per month."""
    return fuel.approx_fuel_price_quantiles(read_table(spark, folder, "fill_ups"))


def station_alias_groups(spark, folder):
    """Stations that are one place, grouped through shared names and addresses."""
    return fuel.station_alias_groups(read_table(spark, folder, "stations"))


def car_service_history_text(spark, folder):
    """Per car, its service items as one ordered text."""
    return fleet.car_service_history_text(read_table(spark, folder, "other_services"))


def driver_car_purchase_rank(spark, folder):
    """Rank of each car within its driver's cars by purchase date."""
    return fleet.driver_car_purchase_rank(read_table(spark, folder, "cars"))


def expected_fuel_economy_model(spark, folder):
    """Expected economy per car and the fill-ups far below it."""
    t = _reader(spark, folder)
    return fleet.expected_fuel_economy_model(t("fill_ups"), t("cars"))


# ---------------------------------------------------------------- documents and exports

def _fleet_elements(spark, folder):
    t = _reader(spark, folder)
    return documents.fleet_document_elements(t("drivers"), t("cars"), t("fill_ups"),
                                             t("oil_changes"), t("other_services"), t("tires"))


def fleet_documents(spark, folder):
    """The XML document of every driver, as ordered element rows with their car and kind."""
    return _fleet_elements(spark, folder)


def fleet_document_files(spark, folder):
    """The written XML document of every driver, line by line."""
    return documents.write_documents(spark, _fleet_elements(spark, folder), "driver_id",
                                     fresh_folder(spark, "fleet-documents"))


def invoice_documents(spark, folder):
    """The written XML document of every invoice, line by line."""
    t = _reader(spark, folder)
    elements = documents.invoice_document_elements(t("invoices"), t("line_items"), t("time_logs"), t("projects"))
    return documents.write_documents(spark, elements, "invoice_id", fresh_folder(spark, "invoice-documents"))


def driver_cars_json(spark, folder):
    """One JSON document per driver listing the driver's cars."""
    t = _reader(spark, folder)
    return documents.driver_cars_json(t("drivers"), t("cars"))


def cars_snapshot_json(spark, folder):
    """Each car as the JSON object a snapshot file holds."""
    return export.snapshot_json(read_table(spark, folder, "cars"), "car_id")


def export_cars_xml_rows(spark, folder):
    """Writes the XML rows to a fresh folder and returns them as written."""
    rows = export.xml_rows(read_table(spark, folder, "cars"), "car_id")
    out = fresh_folder(spark, "cars-xml-rows")
    rows.select("car_id", "xml").write.parquet(out + "/rows")
    export.write_xml_rows(spark.read.parquet(out + "/rows"), out + "/xml")
    return spark.read.parquet(out + "/rows")


def export_table_snapshots(spark, folder):
    """Snapshot of every business table; one status row per table."""
    tables = {name: read_table(spark, folder, name) for name in BUSINESS_TABLES}
    return export.export_tables(spark, tables, fresh_folder(spark, "table-snapshots"))


def validate_terms_rules_xml(spark, folder):
    """Whether each terms object's rules are well-formed XML."""
    records = read_table(spark, folder, "snapshot_records")
    return sync.validate_terms_rules(records)


def sync_cars_from_snapshot(spark, folder):
    """Cars synced with their snapshot and written with the quarantine."""
    return sync.apply_sync(spark, f"{folder.rstrip('/')}/snapshot_records.parquet",
                           f"{folder.rstrip('/')}/cars.parquet",
                           fresh_folder(spark, "cars-sync"), "cars")


def sync_drivers_from_snapshot(spark, folder):
    """Drivers synced with their snapshot and written with the quarantine."""
    return sync.apply_sync(spark, f"{folder.rstrip('/')}/snapshot_records.parquet",
                           f"{folder.rstrip('/')}/drivers.parquet",
                           fresh_folder(spark, "drivers-sync"), "drivers")


def sync_vehicle_tables(spark, folder):
    """Drivers and cars synced together, published only when clean."""
    t = _reader(spark, folder)
    return sync.sync_vehicle_tables(spark, t("drivers"), t("cars"), t("snapshot_records"),
                                    _children(spark, folder), fresh_folder(spark, "vehicle-sync"))


# ---------------------------------------------------------------- streams

def stream_fill_up_ingest(spark, folder):
    """Fill-ups ingested as a stream with checks, costs and quarantine."""
    return streams.stream_fill_up_ingest(spark, folder, read_table(spark, folder, "cars"),
                                         fresh_folder(spark, "fill-up-ingest"))


def stream_loan_balances(spark, folder):
    """Loan balances kept current from a stream of transactions."""
    return streams.stream_loan_balances(spark, folder, fresh_folder(spark, "loan-balances"))


def stream_monthly_car_costs(spark, folder):
    """Monthly car cost totals kept current from streams of cost rows."""
    return streams.stream_monthly_car_costs(spark, folder, fresh_folder(spark, "monthly-costs"))


def stream_snapshot_validation(spark, folder):
    """Car snapshot objects validated as they stream in."""
    return streams.stream_snapshot_validation(spark, folder,
                                              fresh_folder(spark, "snapshot-validation"))


def unmatched_station_names(spark, folder):
    """Fill-up station texts that name no station, with usage counts and dates."""
    t = _reader(spark, folder)
    return fuel.unmatched_station_names(t("fill_ups"), t("stations"))


def verified_table_backup(spark, folder):
    """A backup of every table, compared with what its files hold."""
    tables = {(schema, name): read_table(spark, folder, name) for name, schema in TABLE_SCHEMAS.items()}
    return backup.back_up(spark, tables, fresh_folder(spark, "backup"))


def suggest_station_names(spark, folder):
    """The station name probably meant by every fill-up text that names none."""
    t = _reader(spark, folder)
    return fuel.suggest_station_names(t("fill_ups"), t("stations"))


def sync_period_headers(spark, folder):
    """Period headers made equal to the periods that have time logs."""
    t = _reader(spark, folder)
    return hours.sync_period_headers(spark, t("reported_time_logs"), t("time_logs"), fresh_folder(spark, "period-headers"))


def bill_unbilled_time(spark, folder):
    """New invoices for time that none covers yet."""
    t = _reader(spark, folder)
    return billing.bill_unbilled_time(spark, t("time_logs"), t("projects"), t("invoices"), fresh_folder(spark, "billing"))


def customer_receivables(spark, folder):
    """What each customer owes at the end of the data."""
    t = _reader(spark, folder)
    return billing.customer_receivables(t("invoices"), t("line_items"), t("time_logs"), t("projects"), RECEIVABLES_DAY)


def invoice_line_amounts(spark, folder):
    """Extended, tax and total amounts of every invoice line."""
    return invoices.invoice_line_amounts(read_table(spark, folder, "line_items"))
