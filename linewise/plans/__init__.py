"""Jobs and queries over a folder of raw feeds.

Every function here takes ``(spark, root)``: ``root`` is a folder holding the
raw feed tables (``sensor_readings.parquet`` and so on). Jobs that publish tables
write them under the cluster's shared folder (``spark.checkpoint.dir``).
"""
