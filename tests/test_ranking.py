from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionlens.operators.ranking import number_within_groups


def test_matches_row_number_with_a_hot_group(spark):
    # One group holds most rows; orders repeat so ties occur.
    rows = [("hot", i % 50, i) for i in range(5000)] + [(f"g{i % 40}", i % 7, i) for i in range(800)] + [(None, i % 3, i) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, o int, id int")
    order = [F.col("o").asc_nulls_last(), F.col("id").asc()]
    got = number_within_groups(df, ["g"], order, num_partitions=16)
    want = df.withColumn("row_num", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.select("g", "o", "id", "row_num").exceptAll(want).count() == 0
    assert got.count() == df.count()


def test_hot_group_with_tied_orders_is_numbered_without_gaps(spark):
    rows = [("hot", i % 2, i) for i in range(4000)] + [("cold", 0, 1)]
    df = spark.createDataFrame(rows, "g string, o int, id int")
    got = number_within_groups(df, ["g"], [F.col("o").asc()], num_partitions=8)
    hot = got.where("g = 'hot'").collect()
    assert sorted(r["row_num"] for r in hot) == list(range(1, 4001))
    assert max(r["row_num"] for r in hot if r["o"] == 0) < min(r["row_num"] for r in hot if r["o"] == 1)


def test_seeded_exercise_ranking_keeps_totals_in_order(spark):
    from sessionlens.operators.ranking import rank_exercises_by_errors
    from tests.fixtures import attempt, attempts_df

    rows = [attempt("S", exercise_name=n, wrong_repeats=w) for n, w in [("a", 2), ("b", 2), ("c", 5), ("d", None)]]
    out = {r.exercise_name: r.rank_incorrect for r in rank_exercises_by_errors(attempts_df(spark, rows), tie_seed=3).collect()}
    assert out["c"] == 1 and {out["a"], out["b"]} == {2, 3} and out["d"] == 4
