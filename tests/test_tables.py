import json
import os
import tempfile
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sessionlens.operators import lookup
from sessionlens.sources.tables import feature_records, read_features, register_tables, run_stored_query, write_table


def test_lookup_filter_reaches_the_scan(spark, odd):
    f = read_features(spark, odd, "features_expected")
    key = f.where("session_group is not null").select("session_group").first()[0]
    df = lookup.session_lookup(f, key)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(session_group), EqualTo(session_group," in plan
    assert all(r.session_group == key for r in df.collect())
    assert lookup.session_lookup(f, None).count() == 0
    assert lookup.session_lookup(f, " " + key).count() == 0


def test_sort_by_session_is_byte_order_nulls_last(spark):
    df = spark.createDataFrame([(k,) for k in ["b", None, "+x", "/y", "9", "Z", "a", "a"]], "session_group string")
    assert [r[0] for r in lookup.sort_by_session(df).collect()] == ["+x", "/y", "9", "Z", "a", "a", "b", None]


def test_first_record_keeps_whole_rows(spark):
    df = spark.createDataFrame([("k", 1, "x", 2), ("k", 2, "y", 1), ("j", 5, "z", 0), (None, 1, "n", 0), (None, 2, "m", 0)], "session_group string, a bigint, b string, version bigint")
    plain = {(r.session_group, r.a, r.b) for r in lookup.first_record_per_session(df).collect()}
    assert plain == {("k", 1, "x"), ("j", 5, "z"), (None, 1, "n")}
    ordered = {(r.session_group, r.a, r.b) for r in lookup.first_record_per_session(df, [-F.col("version")]).collect()}
    assert ("k", 1, "x") in ordered


def test_records_round_trip(spark, odd):
    f = read_features(spark, odd, "features_expected").limit(200)
    for row, rec in zip(f.collect(), feature_records(f).collect()):
        parsed = json.loads(rec.record)
        assert set(parsed) == set(f.columns)
        for k, v in row.asDict().items():
            if isinstance(v, float) and v != v:
                assert parsed[k] is None
            else:
                assert parsed[k] == v


def test_stored_query_binds_tables_and_values(spark):
    folder = tempfile.mkdtemp(prefix="sql-")
    path = os.path.join(folder, "q.sql")
    with open(path, "w") as fh:
        fh.write("SELECT session_group, count(*) AS n FROM {attempts} WHERE pain >= :min_pain GROUP BY session_group")
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", 7)], "session_group string, pain bigint")
    out = {r.session_group: r.n for r in run_stored_query(spark, path, {"min_pain": 5}, attempts=df).collect()}
    assert out == {"a": 1, "b": 1}
    register_tables({"attempts_view": df})
    assert spark.sql("SELECT count(*) FROM attempts_view").first()[0] == 3


def test_write_replaces_output(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    df = spark.createDataFrame([("b", 1), ("a", 2)], "session_group string, v bigint")
    write_table(df, folder + "/t")
    write_table(df.limit(1), folder + "/t")
    assert spark.read.parquet(folder + "/t").count() == 1


FIELDS = ["a", "b", "c"]
text = st.text(alphabet="xy {}%:!é", max_size=12)


@st.composite
def templates(draw):
    parts = draw(st.lists(st.one_of(st.sampled_from(["{a}", "{b}", "{c}"]), st.text(alphabet="xyz %é\n{{}}", max_size=5)), max_size=6))
    body = "".join(parts)
    try:
        body.format(a="", b="", c="")
    except (ValueError, IndexError, KeyError):
        body = "plain"
    return body


def test_range_partitioned_write_gives_disjoint_files(spark):
    folder = tempfile.mkdtemp(prefix="ranged-")
    df = spark.createDataFrame([(f"k{i:04d}", i) for i in range(2000)], "session_group string, v bigint").repartition(7)
    # Small test data: keep adaptive execution from merging the ranges into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_table(df, folder + "/t", range_partition=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    back = spark.read.parquet(folder + "/t")
    spans = back.groupBy(F.input_file_name().alias("f")).agg(F.min("session_group").alias("lo"), F.max("session_group").alias("hi")).orderBy("lo").collect()
    assert len(spans) > 1
    assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))
    assert back.count() == 2000
