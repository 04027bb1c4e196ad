"""Batch and streaming analytics for short, geotagged social posts, built on Spark.

The package filters and flattens raw statuses, resolves their positions, cleans and
tokenizes their text, counts hashtags and keywords, groups posts by region to find
each region's most used words, and keeps running term counts over streams.

Layout:

* ``sources``   -- declared schemas, table readers, stream readers and sinks
* ``functions`` -- ``Column -> Column`` building blocks (text, geometry, JSON)
* ``operators`` -- ``DataFrame -> DataFrame`` transforms, shared by batch and stream
* ``plans``     -- end-to-end jobs over a folder of tables, ``(spark, folder) -> DataFrame``
* ``streaming`` -- Structured Streaming jobs with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
