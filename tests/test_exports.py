"""Snapshot and XML sinks: exact round trips and document shapes."""

import json
import tempfile
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F
from fleetbook.functions.xmlcheck import is_well_formed
from fleetbook.plans import documents, sync
from fleetbook.sources import export
from fleetbook.tables import CARS, read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_reports_failures_and_continues(spark, sf0001):
    out = tempfile.mkdtemp(prefix="export-")
    bad = read_table(spark, sf0001, "cars").select(
        (F.col("car_id") / F.lit(0)).cast("int").alias("car_id"))  # division by zero fails
    tables = {"bad": bad, "drivers": read_table(spark, sf0001, "drivers")}
    status = {r.table_name: (r.rows, r.error) for r in
              export.export_tables(spark, tables, out).collect()}
    assert status["bad"][0] is None and status["bad"][1]
    assert status["drivers"] == (tables["drivers"].count(), None)


def test_snapshot_json_conforms_back(spark, sf0001):
    cars = read_table(spark, sf0001, "cars")
    js = export.snapshot_json(cars, "car_id")
    first = json.loads(js.orderBy("car_id").first().json)
    assert "T" in first.get("purchased_date", "T") and None not in first.values()
    rec = js.select(F.lit("[Vehicles].[Cars].json").alias("file_name"),
                    F.col("car_id").alias("line_no"), F.col("json").alias("record"))
    typed = sync.conform_car_snapshot(rec)
    assert typed.where(F.size("reasons") > 0).count() == 0
    assert same(typed.select(*CARS.columns), cars)


def test_xml_rows_parse_back(spark, sf0001):
    cars = read_table(spark, sf0001, "cars")
    rows = export.xml_rows(cars, "car_id").collect()
    by_id = {r.car_id: r for r in cars.collect()}
    for r in rows:
        el = ET.fromstring(r.xml)
        assert el.tag == "row" and el.attrib["car_id"] == str(r.car_id)
        src = by_id[r.car_id]
        assert el.attrib["make"] == src.make
        assert ("notes" in el.attrib) == (src.notes is not None)
        assert el.attrib["starting_miles"] == f"{src.starting_miles:.2f}"
        assert list(el.attrib)[0] == "car_id"


def test_xml_escaping(spark):
    df = spark.createDataFrame([(1, 'a&b <c> "d" é')], "id bigint, t string")
    xml = export.xml_rows(df, "id").first().xml
    assert xml == '<row id="1" t="a&amp;b &lt;c&gt; &quot;d&quot; é"/>'
    assert ET.fromstring(xml).attrib["t"] == 'a&b <c> "d" é'


def test_well_formed_rules():
    # Made-up XML payloads: valid, two roots, unclosed, plain text, bad entity.
    assert is_well_formed('<?xml version="1.0"?>\n<rules><due days="5"/></rules>\n')
    assert not is_well_formed("<a/><b/>")
    assert not is_well_formed('<rules><due days="5"></rules>')
    assert not is_well_formed("net 30")
    assert not is_well_formed("<a>&nbsp;</a>")
    assert not is_well_formed("<a b=c/>")


def test_documents_keep_childless_parents(spark):
    drivers = spark.createDataFrame([(1, "Ann", None), (2, "Bo", "X")],
                                    "driver_id bigint, name string, user_id string")
    cars = spark.createDataFrame([(5, 1, "Varda", "Orro", 2001, None)],
                                 "car_id bigint, driver_id bigint, make string, model string, "
                                 "year int, sub_model string")
    got = {r.driver_id: json.loads(r.json) for r in documents.driver_cars_json(drivers, cars).collect()}
    assert got[2] == {"driver_id": 2, "name": "Bo", "user_id": "X"}
    assert got[1]["cars"] == [{"car_id": 5, "make": "Varda", "model": "Orro", "year": 2001}]


def parsed(lines, key):
    """Every document as a parsed tree, from its lines in order."""
    found = {}
    for r in sorted(lines.collect(), key=lambda r: (r[key], r.line_no)):
        found.setdefault(r[key], []).append(r.line)
        assert r.line_no == len(found[r[key]])
    return {k: ET.fromstring("".join(v)) for k, v in found.items()}


def test_fleet_documents_parse_back(spark, sf0001, tmp_path):
    def r(n):
        return read_table(spark, sf0001, n)
    out = str(tmp_path)
    notes = "tab\t line\n <&> \"é\""
    cars = r("cars").withColumn("notes", F.lit(notes))
    extra = spark.createDataFrame([(999, "No Cars", None)], r("drivers").schema)
    docs = parsed(documents.write_documents(spark, documents.fleet_document_elements(
        r("drivers").unionByName(extra), cars, r("fill_ups"), r("oil_changes"), r("other_services"), r("tires")),
        "driver_id", out), "driver_id")
    assert len(docs) == r("drivers").count() + 1 and len(docs[999]) == 0
    found = {int(c.get("id")): (int(d), c) for d, tree in docs.items() for c in tree}
    assert {k: d for k, (d, _) in found.items()} == {c.car_id: c.driver_id for c in cars.collect()}
    assert {c.get("notes") for _, c in found.values()} == {notes}
    fills = {}
    for f in r("fill_ups").orderBy("fill_up_id").collect():
        fills.setdefault(f.car_id, []).append(str(f.fill_up_id))
    assert {k: [e.get("id") for e in c.findall("fill-up")] for k, (_, c) in found.items()} == {
        k: fills.get(k, []) for k in found}
    alone = documents.read_document(spark, out, "driver_id", 1).collect()
    assert ET.tostring(ET.fromstring("".join(r.line for r in alone))) == ET.tostring(docs[1])


def test_invoice_documents_have_every_section(spark, sf0001, tmp_path):
    def r(n):
        return read_table(spark, sf0001, n)
    docs = parsed(documents.write_documents(spark, documents.invoice_document_elements(
        r("invoices"), r("line_items"), r("time_logs"), r("projects")), "invoice_id", str(tmp_path)), "invoice_id")
    rows = {i.invoice_id: i for i in r("invoices").collect()}
    assert set(docs) == set(rows)
    lines, logs = {}, {}
    for line in r("line_items").collect():
        lines.setdefault(line.invoice_id, []).append(line)
    for log in r("time_logs").collect():
        logs.setdefault(log.invoice_id, []).append(log)
    for k, tree in docs.items():
        kinds = [e.tag for e in tree]
        own, worked = lines.get(k, []), logs.get(k, [])
        assert kinds == ["customer", "terms", *["line-item"] * len(own), "line-item-total",
                         *["tracked-time"] * len(worked), "tracked-time-total"]
        assert tree.find("customer").get("name-company") == rows[k].company_name
        assert tree.find("terms").get("name") == rows[k].terms_name
        total = sum(x.quantity * x.unit_price * (1 + (x.tax_rate or 0)) for x in own)
        assert abs(float(tree.find("line-item-total").get("line-total", 0)) - float(total)) < 0.006
        hours = sum(float(e.get("hours")) for e in tree.findall("tracked-time"))
        assert abs(float(tree.find("tracked-time-total").get("hours", 0)) - hours) < 0.006 * (1 + len(worked))


def test_spark_xml_writer_rows(spark, sf0001):
    out = tempfile.mkdtemp(prefix="xml-") + "/cars"
    cars = read_table(spark, sf0001, "cars")
    export.write_xml_rows_with_spark(cars, out)
    back = spark.read.format("xml").option("rowTag", "row").option("attributePrefix", "_") \
        .load(out)
    assert back.count() == cars.count()
    assert sorted(r._car_id for r in back.collect()) == sorted(r.car_id for r in cars.collect())


def test_driver_cars_json_matches_rows(spark, sf001):
    drivers, cars = read_table(spark, sf001, "drivers"), read_table(spark, sf001, "cars")
    got = {r.driver_id: json.loads(r.json) for r in
           documents.driver_cars_json(drivers, cars).collect()}
    by_driver = {}
    for c in sorted(cars.collect(), key=lambda r: r.car_id):
        item = {k: c[k] for k in ("car_id", "make", "model", "year", "sub_model")
                if c[k] is not None}
        by_driver.setdefault(c.driver_id, []).append(item)
    for d in drivers.collect():
        want = {k: d[k] for k in ("driver_id", "name", "user_id") if d[k] is not None}
        if d.driver_id in by_driver:
            want["cars"] = by_driver[d.driver_id]
        assert got[d.driver_id] == want
    assert len(got) == drivers.count()


def test_terms_rules_validation_matches_brute_force(spark, sf001):
    from xml.parsers import expat

    records = read_table(spark, sf001, "snapshot_records")
    got = {r.line_no: (r.term_id, r.is_valid) for r in sync.validate_terms_rules(records).collect()}
    want = {}
    for r in records.where(F.col("file_name") == "[Accounting].[Terms].json").collect():
        obj = json.loads(r.record)
        if obj.get("rules") is None:
            continue
        try:
            expat.ParserCreate().Parse(obj["rules"].strip(), True)
            ok = True
        except expat.ExpatError:
            ok = False
        want[r.line_no] = (obj.get("term_id"), ok)
    assert got == want
