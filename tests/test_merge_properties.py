"""Merge laws on generated tables: a full merge makes the target equal to the
source, and merging again changes nothing."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetbook.operators import merge

values = st.one_of(st.none(), st.sampled_from(["a", "A", "b", "a ", "é"]))
rows = st.dictionaries(st.integers(min_value=1, max_value=12), st.tuples(values, values),
                       max_size=10)


def frame(spark, data):
    return spark.createDataFrame([(k, a, b) for k, (a, b) in data.items()],
                                 "id bigint, x string, y string")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_full_merge_equals_source(spark, target, source):
    t, s = frame(spark, target), frame(spark, source)
    classified = merge.classify(t, s, ["id"], ["id", "x", "y"])
    merged = merge.merged_rows(classified)
    assert sorted(tuple(r) for r in merged.collect()) == \
        sorted((k, a, b) for k, (a, b) in source.items())
    feed = {r.id: r.action for r in merge.change_feed(classified, "id").collect()}
    assert {k for k, a in feed.items() if a == "INSERT"} == set(source) - set(target)
    assert {k for k, a in feed.items() if a == "DELETE"} == set(target) - set(source)
    again = merge.classify(merged, s, ["id"], ["id", "x", "y"])
    assert merge.change_feed(again, "id").count() == 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_sql_compare_updates_are_a_subset(spark, target, source):
    t, s = frame(spark, target), frame(spark, source)

    def updates(mode):
        c = merge.classify(t, s, ["id"], ["id", "x", "y"], compare=mode)
        return {r.id for r in merge.change_feed(c, "id").collect() if r.action == "UPDATE"}
    assert updates("sql") <= updates("exact")
