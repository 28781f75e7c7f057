"""Compare a source table with a replica built from its change log."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare(source: DataFrame, replica: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key that is only in ``source`` ('missing'), only in ``replica``
    ('extra'), or in both with a differing column ('different').

    Columns compare null-safely and exactly.  ``columns`` lists the differing
    column names, comma-separated in the given order (null unless different).
    One full outer join on the keys; both sides are projected to the compared
    columns first.
    """
    keys, columns = list(keys), list(columns)
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in columns]).withColumn("_in_s", F.lit(True))
    r = replica.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in columns]).withColumn("_in_r", F.lit(True))
    j = s.join(r, keys, "full_outer")
    diff_names = [F.when(~F.col(f"_s_{c}").eqNullSafe(F.col(f"_r_{c}")), F.lit(c)) for c in columns]
    listed = F.concat_ws(",", *diff_names)
    status = (
        F.when(F.col("_in_r").isNull(), "missing")
        .when(F.col("_in_s").isNull(), "extra")
        .when(listed != "", "different")
    )
    out = j.select(*keys, status.alias("status"), F.when(status == "different", listed).alias("columns"))
    return out.filter(F.col("status").isNotNull())
