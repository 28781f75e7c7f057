"""cdcflow: change-data-capture replication and analytics on Spark.

Row-level change events from a MySQL table and a PostgreSQL table arrive as
keyed topic records, land as JSON text in one landing table per topic, and are
merged into keyed replicas: newest event per key, delete on ``d``, otherwise
insert or replace.  Everything is expressed with DataFrame operations so that
Catalyst plans the scans, shuffles and joins.

Layout:

* ``functions`` - column expressions: envelope parsing, dialects, time decoding.
* ``sources``   - table locations, readers and writers.
* ``operators`` - DataFrame -> DataFrame building blocks (flatten, newest per
  key, merge, views, history, change logs, audits).
* ``streaming`` - Structured Streaming jobs (landing, replication, volume).
* ``plans``     - named jobs over a folder of tables, one per query.
"""

__version__ = "0.1.0"
