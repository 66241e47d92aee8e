"""Running totals of series that are too long for one task.

A series is cut into segments that follow each other. Each segment is summed up
by itself, the few sums are run through in order, and every row joins what came
before its segment with what came before it inside. Any total works that can be
merged: sums, products, maxima, counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Total:
    """A running total: ``aggregate`` of ``value``, where ``merge`` puts two neighbouring parts together."""

    name: str
    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_totals(rows: DataFrame, key: str, segment: str, order: Sequence[str | Column], totals: Sequence[Total], own_row: bool = True) -> DataFrame:
    """Add each total over the key's rows up to this one, with or without the row itself.

    ``segment`` must not be NULL, and must rise with the order of the rows;
    what is equal in it is the work of one task. ``rows`` is read twice. A
    total is NULL where no earlier row has a value. Rows without a key are
    left out.
    """
    inside = Window.partitionBy(key, segment).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
    earlier = Window.partitionBy(key).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(key, segment).agg(*(t.aggregate(t.value).alias(t.name) for t in totals))
    carried = parts.select(key, segment, *(t.aggregate(F.col(t.name)).over(earlier).alias(f"_{t.name}_before") for t in totals))
    joined = rows.join(carried, [key, segment])
    within = joined.select("*", *(t.aggregate(t.value).over(inside).alias(f"_{t.name}_within") for t in totals))
    merged = []
    for t in totals:
        before, here = F.col(f"_{t.name}_before"), F.col(f"_{t.name}_within")
        merged.append(F.when(before.isNull(), here).when(here.isNull(), before).otherwise(t.merge(before, here)).alias(t.name))
    return within.select(*rows.columns, *merged)
