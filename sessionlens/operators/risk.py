"""The risk that a patient's next session goes wrong.

Each session is described by a few levels: how it went, how the two before
it went, pain, and whether it was left early. Spark counts the sessions of
each combination by how the next one went; logistic regression is fitted to
these counts, whose number doesn't depend on the data. Patients fall into
groups, and each group is judged by a model that never saw its patients.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.neighbours import with_neighbours
from sessionlens.schemas import KEY

FOLDS = 5
SHRINKAGE = 20.0  # pull of every effect towards none, in sessions
# Levels of each description; the last one of ``before`` means no earlier session.
LEVELS = {"now": 3, "before": 4, "pain_level": 4, "left_early": 2}


def distinct_sessions(features: DataFrame) -> DataFrame:
    """Feature rows whose key occurs once, and whose patient and number then occur once."""
    row = F.first(F.struct("patient_id", "session_number", "session_is_nok", "pain", "leave_session")).alias("r")
    single = features.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), row).where("n = 1").select(KEY, "r.*")
    known = single.where(F.col("patient_id").isNotNull() & F.col("session_number").isNotNull())
    row = F.first(F.struct(KEY, "session_is_nok", "pain", "leave_session")).alias("r")
    return known.groupBy("patient_id", "session_number").agg(F.count(F.lit(1)).alias("n"), row).where("n = 1").select("patient_id", "session_number", "r.*")


def described(sessions: DataFrame) -> DataFrame:
    """Sessions with their levels, their patient's group and ``next_is_nok``; only the latter looks ahead."""
    near = with_neighbours(sessions, ["patient_id"], [F.col("session_number").asc()], F.struct("session_is_nok"), {"_next": -1, "_last": 1, "_second": 2})

    def nok(c: str) -> Column:
        return F.coalesce((F.col(f"{c}.session_is_nok") == 1).cast("int"), F.lit(0))

    pain = F.when(F.col("pain").isNull(), 0).when(F.col("pain") <= 3, 1).when(F.col("pain") <= 6, 2).otherwise(3)
    return near.select(
        KEY,
        "patient_id",
        "session_number",
        F.col("_next.session_is_nok").cast("bigint").alias("next_is_nok"),
        F.pmod(F.xxhash64("patient_id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.when(F.col("session_is_nok").isNull(), 2).when(F.col("session_is_nok") == 1, 1).otherwise(0).alias("now"),
        F.when(F.col("_last").isNull(), 3).otherwise(nok("_last") + nok("_second")).alias("before"),
        pain.alias("pain_level"),
        F.col("leave_session").isNotNull().cast("int").alias("left_early"),
    )


def _design(cells: np.ndarray) -> np.ndarray:
    """A column for every level but the first of each description, and one for all rows."""
    columns = [cells[:, i] == level for i, n in enumerate(LEVELS.values()) for level in range(1, n)]
    return np.column_stack([*columns, np.ones(len(cells), bool)]).astype(float)


def fit(cells: np.ndarray, n: np.ndarray, nok: np.ndarray) -> np.ndarray:
    """Effects of the levels, from the sessions ``n`` of each cell and those followed by one that went wrong."""
    x = _design(cells)
    pull = np.full(x.shape[1], SHRINKAGE)
    pull[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's steps
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.diag(pull), x.T @ (nok - n * p) - pull * beta)
    return beta


def next_session_risk(features: DataFrame) -> DataFrame:
    """Every session with ``next_is_nok`` and ``risk``, the chance that the patient's next one goes wrong.

    Keys that repeat, and then patients' session numbers that repeat, are
    left out. Without any session to learn from, the risk is one half.
    """
    sessions = described(distinct_sessions(features)).checkpoint()
    names = ["fold", *LEVELS]
    counts = sessions.where("next_is_nok in (0, 1)").groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.sum("next_is_nok").alias("nok")).toPandas()
    cells = np.array(list(product(*map(range, LEVELS.values()))))
    rows = []
    for fold in range(FOLDS):
        others = counts[counts["fold"] != fold]
        effects = fit(others[list(LEVELS)].to_numpy(int).reshape(-1, len(LEVELS)), others["n"].to_numpy(float), others["nok"].to_numpy(float))
        risks = 1 / (1 + np.exp(-_design(cells) @ effects))
        rows += [(fold, *cell, risk) for cell, risk in zip(cells.tolist(), risks.tolist(), strict=True)]
    table = features.sparkSession.createDataFrame(rows, ", ".join(f"{c} int" for c in names) + ", risk double")
    return sessions.join(F.broadcast(table), names).select(KEY, "patient_id", "session_number", "next_is_nok", "risk")
