import os
import tempfile

from sessionlens.__main__ import main
from sessionlens.sources.tables import table_path


def test_commands_write_their_outputs(spark, odd):
    out = tempfile.mkdtemp(prefix="cli-")
    main(["features", "--attempts", table_path(odd, "exercise_results"), "--out", os.path.join(out, "features")])
    main(["features", "--stored-query", "--attempts", table_path(odd, "exercise_results"), "--out", os.path.join(out, "features_sql")])
    a = spark.read.parquet(os.path.join(out, "features"))
    b = spark.read.parquet(os.path.join(out, "features_sql"))
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    main(["report", "diff_columns", "--tables", odd, "--out", os.path.join(out, "diff")])
    assert spark.read.parquet(os.path.join(out, "diff")).columns == ["column_name", "differing_rows"]
    main(["compare", "--expected", table_path(odd, "features_expected"), "--actual", table_path(odd, "features_actual"), "--out", os.path.join(out, "cmp")])
    assert sorted(os.listdir(os.path.join(out, "cmp"))) == ["cells", "one_sided", "repeated"]
