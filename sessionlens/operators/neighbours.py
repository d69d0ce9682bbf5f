"""Values of the rows a few places earlier or later in each group.

``lag`` and ``lead`` sort a whole group in one task. Here the rows are
numbered across tasks, and each row sends its value to the places that ask
for it, so a group that holds a third of all rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.ranking import number_within_groups


def with_neighbours(rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], value: Column, places: Mapping[str, int]) -> DataFrame:
    """Add ``value`` of other rows of the group under the names in ``places``.

    1 is the row just before in ``order_by`` order, 2 the one before that, -1
    the row just after; NULL where there is none. Group columns must not be
    NULL.
    """
    placed = number_within_groups(rows, group_cols, order_by, "_place", out_type="long")
    sent = F.array(*[F.struct((F.col("_place") + step).alias("_place"), F.lit(name).alias("_for")) for name, step in places.items()])
    values = placed.select(*group_cols, value.alias("_value"), F.explode(sent).alias("_to")).select(*group_cols, "_to._place", "_to._for", "_value")
    found = values.groupBy(*group_cols, "_place").agg(*[F.max(F.when(F.col("_for") == name, F.struct("_value")))["_value"].alias(name) for name in places])
    return placed.join(found, [*group_cols, "_place"], "left").drop("_place")
