"""Array files cut at any byte give the objects that a parser finds. All values are made up for the test."""

import json
import random
from fleetbook.sources.arrays import list_files, read_arrays


def test_ranges_of_any_size(spark, tmp_path):
    rnd = random.Random(1)
    texts = ['}', '{"', 'a\\', '\\"}', 'é}{', '],[', "x" * 50, "", "\n"]
    files = {f"[S].[T{k}].json": [
        {"id": n, "t": "".join(rnd.choices(texts, k=3)), **({"in": {"a": [{"b": "}"}, {}]}} if rnd.random() < .3 else {})}
        for n in range(rnd.choice((0, 1, 300)))] for k in range(5)}
    files["[S].[Big].json"] = [{"id": n, "t": "}" * (n % 7)} for n in range(2000)]
    for name, rows in files.items():
        (tmp_path / name).write_text(json.dumps(rows, indent=rnd.choice((None, 2)), ensure_ascii=rnd.random() < .5))
    (tmp_path / "other.txt").write_text("[{}]")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = read_arrays(spark, str(tmp_path)).collect()
        assert {r.file_name for r in list_files(spark, str(tmp_path), "*.json").collect()} == set(files)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for name, rows in files.items():
        found = sorted((r.line_no, r.record) for r in got if r.file_name == name)
        assert [n for n, _ in found] == list(range(1, len(rows) + 1))
        assert [json.loads(r) for _, r in found] == rows
