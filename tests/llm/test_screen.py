import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from sessionlens.llm import screen


def test_a_full_screen_takes_little_memory_of_the_driver(spark):
    """Its words must not become Python rows, whatever the session says about Arrow."""
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    tracemalloc.start()
    try:
        sent = screen.build(spark.range(300_000), F.xxhash64("id"), 27)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(setting, before)
    keys = np.array([r[0] for r in spark.range(100).select(F.xxhash64("id")).collect()], np.int64).view(np.uint64)
    assert screen.marked(sent.value, keys).all()
    assert most < 50_000_000  # the screen itself has 16 MB
