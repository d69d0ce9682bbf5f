import datetime as dt
import glob
import os
import tempfile

import pytest

from sessionlens.streaming.late import late_attempts

SCHEMA = "session_group string, session_exercise_result_id bigint, recorded_at timestamp"


@pytest.mark.parametrize("block_rows", [1, 2, 5, 1000])
def test_late_flags_match_a_row_by_row_replay(spark, block_rows):
    base = dt.datetime(2025, 1, 1)
    files = [[0, 2, None, 5, 4, 3, 6], [1, 5, 9, None, 8, 7], [9, 8, 10, 2]]
    folder, scratch = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-parts-")
    expected, latest, number = {}, None, 0
    for k, hours in enumerate(files):
        rows = []
        for h in hours:
            late = h is not None and latest is not None and h < latest - 1
            expected[number] = (late, (latest - 1 - h) * 3600 if late else None)
            latest = h if latest is None else max(latest, h if h is not None else latest)
            rows.append(("S", number, None if h is None else base + dt.timedelta(hours=h)))
            number += 1
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/{k}")
        (written,) = glob.glob(f"{scratch}/{k}/*.parquet")
        target = os.path.join(folder, f"{9 - k}.parquet")  # names run against the order of arrival
        os.rename(written, target)
        os.utime(target, (1_000_000 * (k + 1),) * 2)
    found = late_attempts(spark.read.parquet(folder), "1 hour", block_rows).collect()
    assert {r.session_exercise_result_id: (r.is_late, r.seconds_beyond_allowance) for r in found} == expected
