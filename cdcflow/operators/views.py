"""Consumer views over a replica.

``replica_view`` projects the stored replica back to the source table's
columns and hides delete markers.  ``evolving_view`` reads rows written before
and after a column was added (or dropped) as one table: its columns are the
union of the fields found in the stored row images, found with a distributed
``distinct`` whose small result is the only thing brought to the driver.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.dialects import Dialect, MYSQL_USERS
from cdcflow.functions.envelope import parse_object, text_struct
from cdcflow.operators.replica import live_rows
from cdcflow.operators.schemas import decode_declared
from cdcflow.operators.sequence import with_position

__all__ = ["replica_view", "evolving_view", "with_position", "image_fields"]


def replica_view(replica: DataFrame, dialect: Dialect) -> DataFrame:
    """Source-shaped rows: ``id`` is the row image's id, then the data columns."""
    return live_rows(replica).select(F.col("after_id").alias("id"), *(dialect.view_columns or dialect.data_columns))


def image_fields(replica: DataFrame) -> list[str]:
    """Distinct top-level field names of the stored row images (a small set)."""
    keys = (
        live_rows(replica)
        .select(F.explode(F.json_object_keys("payload")).alias("field"))
        .distinct()
        .collect()
    )
    return [r.field for r in keys if r.field is not None]


def evolving_view(
    replica: DataFrame,
    dialect: Dialect = MYSQL_USERS,
    declared: Callable[[], dict[str, tuple[str, str | None]]] | None = None,
) -> DataFrame:
    """One row per live key (``id`` = record key) with every field any live image has.

    Known fields are typed by the dialect; other fields take the type their
    embedded schemas declare (``declared`` returns them, see
    ``schemas.declared_fields``; it is only called when such fields exist), or
    stay text.  A field missing from a row's image is null.
    """
    found = set(image_fields(replica))
    known = {f.name: f for f in dialect.image}
    declared = declared() if declared and any(n not in known for n in found) else None
    names = [n for n in dialect.image_names if n in found and n != "id"]
    names += sorted(n for n in found if n not in known)
    parsed = live_rows(replica).select("id", parse_object(F.col("payload"), text_struct(*names)).alias("_p"))
    cols = []
    for n in names:
        raw = F.col("_p")[n]
        if n in known:
            col = known[n].decode(raw).cast(known[n].type)
        elif declared and n in declared:
            col = decode_declared(raw, *declared[n])
        else:
            col = raw
        cols.append(col.alias(n))
    return parsed.select("id", *cols)
