import tempfile

import pytest
from pyspark.sql import functions as F
from sessionlens.operators.compare import compare_job
from sessionlens.operators.quality import feature_checks_job, feature_table_checks
from sessionlens.plans.feature_job import run_feature_build
from sessionlens.sources.tables import read_features, table_path


def test_compare_job_writes_three_tables(spark, odd):
    out = tempfile.mkdtemp(prefix="cmp-")
    e = read_features(spark, odd, "features_expected")
    a = read_features(spark, odd, "features_actual")
    result = compare_job(e, a, out)
    assert set(result) == {"cells", "one_sided", "repeated"}
    assert result["cells"].count() > 0 and result["one_sided"].count() > 0
    assert set(result["one_sided"].columns) == {"session_group", "side", "rows"}


def test_checks_quarantine_keeps_whole_rows(spark, odd):
    out = tempfile.mkdtemp(prefix="q-") + "/quarantine"
    f = read_features(spark, odd, "features_expected")
    written = feature_checks_job(f, out)
    assert written.count() == feature_table_checks(f).count()
    assert "row" in written.columns and "check_name" in written.columns


def test_clean_build_fails_no_check(spark, odd):
    out = tempfile.mkdtemp(prefix="fb-") + "/features"
    built = run_feature_build(spark, table_path(odd, "exercise_results"), out)
    clean = built.where(F.col("session_group").isNotNull())
    # Built features keep the laws except where the input itself is negative.
    assert feature_table_checks(clean).where("check_name in ('repeated_key', 'null_key', 'ratio_nan', 'distinct_exceeds_exercises', 'reasons_exceed_exercises')").count() == 0
