"""What changed from one delivered version of a row to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_changes(rows: DataFrame, key: Sequence[str], version: str, chain: Sequence[str] = ()) -> DataFrame:
    """Compares every version with the one just before it, key by key.

    ``rows`` holds a row per key and version; all its other columns are compared, and two
    NULLs are equal. The versions of a chain are those that any of its rows has. Each
    chain has its own, so one may skip what another has; without ``chain``, all rows are
    one. ``chain`` columns belong to ``key``.

    Returns key, ``version`` (the later one), previous (the one before), change and the
    compared columns in the structs old and new, NULL where the key is missing. A change
    is added, removed or changed; what stays as it was gives no row, nor does a chain's
    first version. Every row is looked at once, beside the row of its key before and after.
    """
    values = [c for c in rows.columns if c not in (*key, version)]
    order = Window.partitionBy(*chain).orderBy(version)
    versions = (rows.select(*chain, version).distinct()
                .withColumn("before", F.lag(version).over(order)).withColumn("after", F.lead(version).over(order)))
    rows = rows.select(*key, version, F.struct(*values).alias("own")).join(versions, [*chain, version])

    own = Window.partitionBy(*key).orderBy(version)
    rows = rows.withColumn("last", F.lag(F.struct(version, "own")).over(own)).withColumn("next", F.lead(version).over(own))
    none = F.lit(None).cast(rows.schema["own"].dataType)
    there = F.col(f"last.{version}").eqNullSafe(F.col("before"))

    def event(at, previous, change, old, new):
        return F.struct(at.alias(version), previous.alias("previous"), F.lit(change).alias("change"), old.alias("old"), new.alias("new"))

    arrived = (F.when(F.col("before").isNull(), None)
               .when(~there, event(F.col(version), F.col("before"), "added", none, F.col("own")))
               .when(~F.col("last.own").eqNullSafe(F.col("own")), event(F.col(version), F.col("before"), "changed", F.col("last.own"), F.col("own"))))
    left = F.when(F.col("after").isNotNull() & ~F.col("next").eqNullSafe(F.col("after")),
                  event(F.col("after"), F.col(version), "removed", F.col("own"), none))
    return rows.select(*key, F.inline(F.array_compact(F.array(arrived, left))))
