"""How many tasks share a grouping of single rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows of one task while there are few tasks, and the most that one task gets.
FEW_ROWS, MOST_ROWS = 250_000, 2_000_000
#: Up to this many partitions, Spark writes a shuffle without holding its rows in memory.
UNBUFFERED = 200


def partitions_for(rows: int) -> int:
    return max(1, min(math.ceil(rows / FEW_ROWS), UNBUFFERED), math.ceil(rows / MOST_ROWS))


def by_key(df: DataFrame, *keys: str, weight: int = 1) -> DataFrame:
    """Bring rows with equal ``keys`` to one task, in as many tasks as the number of rows needs.

    For groupings that hardly merge any rows, such as one by every column. Done
    before the shuffle as well, these would hold a whole part of a file in
    memory. A grouping by ``keys`` and further columns then needs no other
    shuffle. ``weight`` is the number of rows that each row becomes after it.
    """
    return df.repartition(partitions_for(df.count() * weight), *keys)
