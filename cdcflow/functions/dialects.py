"""Source dialects: what differs between the MySQL and the PostgreSQL replica.

A dialect names the landing table and topic of one captured table, the log
position columns its connector writes, the order that decides the newest event
of a key, and the typed columns of its row image.  The merge, history and
streaming code is shared; only these values change.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdcflow.functions import times
from cdcflow.functions.envelope import as_long

Decoder = Callable[[Column], Column]


@dataclass(frozen=True)
class ImageField:
    """One column of a row image: its name, Spark type and decoder from JSON text."""

    name: str
    type: str
    decode: Decoder


@dataclass(frozen=True)
class Dialect:
    name: str  # short table name: 'users' or 'product'
    landing_table: str
    replica_label: str
    topic: str
    image: tuple[ImageField, ...]
    # Position columns derived from the envelope's source block, in output order.
    positions: tuple[tuple[str, Callable[[Column], Column], str], ...]
    # Columns that rank events of one key, most significant first; all descending, nulls lowest.
    order: tuple[str, ...]
    # Data columns of the source table's own definition (the consumer view).
    view_columns: tuple[str, ...] = ()

    @property
    def image_names(self) -> list[str]:
        return [f.name for f in self.image]

    @property
    def position_names(self) -> list[str]:
        return [p[0] for p in self.positions]

    @property
    def data_columns(self) -> list[str]:
        """Image columns other than the id."""
        return [f.name for f in self.image if f.name != "id"]


def _text(c: Column) -> Column:
    return c


def _empty_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


MYSQL_USERS = Dialect(
    name="users",
    landing_table="cdc_mysql_inventory_users",
    replica_label="replica_mysql_inventory_users",
    topic="mysqldb.inventory.users",
    image=(
        ImageField("id", "bigint", as_long),
        ImageField("name", "string", _text),
        ImageField("email", "string", _text),
        ImageField("password", "string", _text),
        ImageField("created_on", "timestamp", times.iso_to_timestamp),
        ImageField("phone", "string", _text),
    ),
    positions=(
        ("binlog_gtid", lambda src: _empty_if_null(src["gtid"]), "string"),
        ("binlog_file", lambda src: _empty_if_null(src["file"]), "string"),
        ("binlog_pos", lambda src: as_long(src["pos"]), "bigint"),
    ),
    order=("ts_ms_cdc", "binlog_file", "binlog_pos", "offset"),
    view_columns=("name", "email", "password", "created_on"),
)

POSTGRES_PRODUCT = Dialect(
    name="product",
    landing_table="cdc_postgres_inventory_product",
    replica_label="replica_postgres_inventory_product",
    topic="postgresdb.inventory.product",
    image=(
        ImageField("id", "bigint", as_long),
        ImageField("name", "string", _text),
        ImageField("description", "string", _text),
        ImageField("created_on", "timestamp_ntz", times.micros_or_text_to_ntz),
    ),
    positions=(("lsn", lambda src: as_long(src["lsn"]), "bigint"),),
    order=("ts_ms_cdc", "lsn", "offset"),
    view_columns=("name", "description", "created_on"),
)

DIALECTS = (MYSQL_USERS, POSTGRES_PRODUCT)


def by_name(name: str) -> Dialect:
    for d in DIALECTS:
        if name in (d.name, d.landing_table, d.topic):
            return d
    raise KeyError(name)
