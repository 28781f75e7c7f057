"""Parsing of landed change records.

A landing row has two JSON text columns, exactly as the sink wrote them:

* ``record_metadata``: ``{"CreateTime", "topic", "partition", "offset", "key"}``
  where ``key`` is the record key ``{"schema", "payload": {"id": n}}``.
* ``record_content``: the change envelope ``{"schema", "payload": {"before",
  "after", "source", "op", "ts_ms", "transaction"}}``.

Both are parsed once with ``from_json`` and a pruned schema.  Every leaf is
read as text and cast afterwards, so a number written as a string (or the
other way round) never turns a valid document into a corrupt one.  The
embedded ``schema`` subtree is skipped by the parser unless a job asks for it.

``from_json`` stops at the end of the first value and ignores what follows.  A
document is therefore parsed as the first element of an array that an empty
object closes: whatever follows the document spoils the array or its length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def text_struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _S) for n in names])


KEY_SCHEMA = T.StructType([T.StructField("payload", text_struct("id"))])

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("CreateTime", _S),
        T.StructField("topic", _S),
        T.StructField("partition", _S),
        T.StructField("offset", _S),
        T.StructField("key", KEY_SCHEMA),
    ]
)

# Source block fields of both connectors; absent ones parse as null.
SOURCE_FIELDS = ("ts_ms", "file", "pos", "gtid", "row", "server_id", "snapshot", "db", "table", "lsn", "txId")

CONTENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("before", _S),  # raw JSON text of the row image
                    T.StructField("after", _S),
                    T.StructField("source", text_struct(*SOURCE_FIELDS)),
                    T.StructField("op", _S),
                    T.StructField("ts_ms", _S),
                ]
            ),
        ),
    ]
)

# The envelope without row images, for jobs that only need keys, positions and times.
CONTENT_SCHEMA_NO_IMAGES = T.StructType(
    [
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("source", text_struct(*SOURCE_FIELDS)),
                    T.StructField("op", _S),
                    T.StructField("ts_ms", _S),
                ]
            ),
        ),
    ]
)

_FIELD_DESCRIPTOR = T.StructType(
    [
        T.StructField("field", _S),
        T.StructField("type", _S),
        T.StructField("optional", T.BooleanType()),
        T.StructField("name", _S),
    ]
)

SCHEMA_SCHEMA = T.StructType(
    [
        T.StructField(
            "schema",
            T.StructType(
                [
                    T.StructField(
                        "fields",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("field", _S),
                                    T.StructField("fields", T.ArrayType(_FIELD_DESCRIPTOR)),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)


def parse_object(text: Column, schema: T.StructType) -> Column:
    """An object whose text was cut from a parsed document; null for any other value."""
    return F.from_json(text, schema)


def parse_document(text: Column, schema: T.StructType) -> Column:
    """A struct of ``doc``, the parsed object, and ``json``, whether the whole text is one JSON value.

    ``doc`` is null for text that isn't JSON and for values that aren't objects.
    """
    closed = F.concat(F.lit("["), text, F.lit(",{}]"))
    is_value = F.size(F.from_json(closed, T.ArrayType(_S), _STRICT)) == 2

    def checked(found: Column) -> Column:
        whole = F.coalesce(F.size(found) == 2, F.lit(False))
        # Only text that holds no object is parsed again.
        json = F.when(whole, F.lit(True)).otherwise(F.coalesce(is_value, F.lit(False)))
        return F.struct(F.when(whole, F.get(found, F.lit(0))).alias("doc"), json.alias("json"))

    # The lambda names the parsed array, so that it is computed once.
    return F.transform(F.array(F.from_json(closed, T.ArrayType(schema), _STRICT)), checked)[0]


def as_long(text: Column) -> Column:
    """JSON scalar text to bigint; anything that is not an integer becomes null."""
    return text.try_cast("bigint")


def as_int(text: Column) -> Column:
    return text.try_cast("int")
