"""Named jobs over a folder of tables.

Every function here takes ``(spark, root)``, where ``root`` is the folder that
holds the tables as ``<name>.parquet``, and returns a DataFrame.
"""
