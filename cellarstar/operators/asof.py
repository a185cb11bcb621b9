"""As-of (point-in-time) lookup of an effective-dated series.

A series such as a price list holds each value from its start instant until the
next start instant of the same key.  The lookup turns the series into half-open
intervals ``[valid_from, valid_to)`` with ``lead`` over the (small) series, then
equi-joins the (large) left side on the key with a range condition.

Why this shape scales:

* The window runs over the series only, never over the fact rows.
* The join is an equi-join on the key and the decade, so Spark can hash-partition it;
  adaptive execution turns it into a broadcast join when the interval table is small at
  run time.  An interval that began before a decade is carried into it.
* When it is not small, the rows of a hot key are dealt out by decade, and adaptive
  execution splits what is still too large.  It could not if the join used the
  partitioning by key that the intervals have from their window.
* Each left row meets only the intervals of its own key and keeps at most one,
  because the intervals of a key are disjoint.  The left row count is preserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Times outside of these decades count as the nearest of them.
FIRST_DECADE, LAST_DECADE = 199, 210


def decade(time: Column) -> Column:
    number = F.floor(F.year(time) / 10).cast("int")
    return F.greatest(F.lit(FIRST_DECADE), F.least(F.lit(LAST_DECADE), number))


def to_intervals(series: DataFrame, by: Sequence[str], start: str, end: str = "valid_to") -> DataFrame:
    """Add ``end``: the next distinct ``start`` of the same key, NULL for the last.

    ``series`` must hold one row per (key, start).
    """
    w = Window.partitionBy(*by).orderBy(F.col(start))
    return series.withColumn(end, F.lead(start).over(w))


def asof_join(
    left: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    left_time: str,
    start: str = "valid_from",
    end: str = "valid_to",
) -> DataFrame:
    """Left join each ``left`` row to the interval of its key containing ``left_time``.

    Bounds are inclusive at ``start`` and exclusive at ``end``; an interval with a
    NULL ``end`` is open.  Rows with a NULL time or key match nothing and keep
    NULL interval columns.  Interval columns other than the key are appended.
    """
    last = F.when(F.col(end).isNull(), LAST_DECADE).otherwise(decade(F.col(end)))
    decades = F.explode(F.sequence(decade(F.col(start)), last)).alias("_asof_decade")
    dated = intervals.where(F.col(start).isNotNull())
    r = dated.select(*[F.col(k).alias(f"_asof_{k}") for k in by], *[c for c in intervals.columns if c not in by], decades)
    # A column of its own: a sort by an expression would compute it again for every comparison.
    left = left.withColumn("_left_decade", F.when(F.col(left_time).isNotNull(), decade(F.col(left_time))))
    cond = F.col("_left_decade") == F.col("_asof_decade")
    for k in by:
        eq = F.col(k) == F.col(f"_asof_{k}")
        cond = cond & eq
    t = F.col(left_time)
    cond = cond & (t >= F.col(start)) & (F.col(end).isNull() | (t < F.col(end)))
    joined = left.join(r, cond, "left")
    return joined.drop("_left_decade", "_asof_decade", *[f"_asof_{k}" for k in by])
