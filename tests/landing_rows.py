"""Build small users landing rows (metadata and content JSON) for tests.

All values are made up for the tests.
"""

import json

TOPIC = "mysqldb.inventory.users"


def users_row(key, op, ts, offset, file="mysql-bin.000001", pos=100, create_ms=None, name="x", partition=0, before_id=None,
              created_on="2026-01-01T00:00:00Z"):
    after = None if op == "d" else {"id": key, "name": name, "email": f"{name}@example.com", "password": "p",
                                     "created_on": created_on}
    before = {"id": before_id if before_id is not None else key, "name": name} if op in ("u", "d") else None
    meta = {"CreateTime": create_ms if create_ms is not None else (ts or 0) + 1000,
            "key": {"schema": {"type": "struct"}, "payload": {"id": key}} if key is not None else None,
            "offset": offset, "partition": partition, "topic": TOPIC}
    content = {"schema": {"type": "struct"},
               "payload": {"before": before, "after": after,
                           "source": {"ts_ms": (ts or 0) // 1000 * 1000, "file": file, "pos": pos, "gtid": None},
                           "op": op, "ts_ms": ts, "transaction": None}}
    return json.dumps(meta), json.dumps(content)


def landing(spark, rows):
    return spark.createDataFrame([users_row(*r[:4], **(r[4] if len(r) > 4 else {})) for r in rows],
                                 "record_metadata string, record_content string")
