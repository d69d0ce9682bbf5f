from sessionlens.operators import compare
from sessionlens.sources.tables import read_features


def _tables(spark):
    schema = "session_group string, a bigint, x double, s string"
    expected = spark.createDataFrame(
        [("k1", 1, 0.5, "None"), ("k2", 2, float("nan"), None), ("k3", 3, 1.0, "a"), ("dup", 1, 1.0, "a"), ("dup", 1, 1.0, "a"), ("only_e", 1, 1.0, "a"), (None, 1, 1.0, "a")],
        schema,
    )
    actual = spark.createDataFrame(
        [("k1", 1, 0.5, None), ("k2", 2, None, None), ("k3", 4, 1.0000001, "b"), ("dup", 1, 1.0, "a"), ("only_a", 1, 1.0, "a"), (None, 1, 1.0, "a")],
        schema,
    )
    return expected, actual


def test_diff_cells_and_sentinel(spark):
    e, a = _tables(spark)
    cells = {(r.session_group, r.column_name): (r.expected, r.actual) for r in compare.diff_cells(e, a).collect()}
    assert cells == {("k1", "s"): ("None", None), ("k3", "a"): ("3", "4"), ("k3", "x"): ("1.0", "1.0000001"), ("k3", "s"): ("a", "b")}
    hidden = {(r.session_group, r.column_name) for r in compare.diff_ignoring_sentinel(e, a).collect()}
    assert ("k1", "s") not in hidden and ("k3", "s") in hidden


def test_diff_columns_counts(spark):
    e, a = _tables(spark)
    got = {r.column_name: r.differing_rows for r in compare.diff_columns(e, a).collect()}
    assert got == {"a": 1, "x": 1, "s": 2}


def test_self_comparison_is_empty(spark, odd):
    e = read_features(spark, odd, "features_expected")
    assert compare.diff_cells(e, e).count() == 0
    assert compare.diff_columns(e, e).count() == 0
    row = compare.tables_match(e.where("session_group is not null").dropDuplicates(["session_group"]), e.where("session_group is not null").dropDuplicates(["session_group"])).collect()[0]
    assert row.matches


def test_tables_match_tolerance_and_counts(spark):
    e, a = _tables(spark)
    r = compare.tables_match(e, a).collect()[0]
    # only_e missing, only_a extra, dup repeated; k1 differs (text None against NULL),
    # k2 differs (NaN against NULL) and k3 differs in a and s.
    assert (r.missing_rows, r.extra_rows, r.repeated_keys, r.changed_rows, r.matches) == (1, 1, 1, 3, False)


def test_one_sided_and_common(spark):
    e, a = _tables(spark)
    assert {(r.session_group, r.side, r.rows) for r in compare.one_sided_keys(e, a).collect()} == {("only_e", "expected", 1), ("only_a", "actual", 1)}
    assert {r.session_group for r in compare.common_sessions(e, a).collect()} == {"k1", "k2", "k3", "dup"}
    assert compare.restrict_to_common_keys(e, a).count() == 5


def test_diff_cells_for_chosen_columns(spark):
    import pytest

    e, a = _tables(spark)
    only_a = {(r.session_group, r.column_name) for r in compare.diff_cells(e, a, ["a"]).collect()}
    assert only_a == {("k3", "a")}
    with pytest.raises(ValueError, match="not shared"):
        compare.diff_cells(e, a, ["build_tag"])


def test_infinite_values_match_only_themselves(spark):
    from sessionlens.operators.compare import tables_match

    def table(x):
        return spark.createDataFrame([("a", x)], "session_group string, ratio double")

    inf = float("inf")
    found = [tables_match(table(x), table(y)).first()["matches"] for x, y in ((inf, inf), (inf, 1.0), (inf, -inf), (1.0, 1.0))]
    assert found == [True, False, False, True]
