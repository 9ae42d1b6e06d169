"""Geographic and language analytics of social-media posts on Spark.

The package turns a raw post feed into per-state counts and map tables, and
answers batch questions about stored posts, profiles and places:

* ``geopulse.functions`` - column expressions (UTF-8 repair, JSON parsing,
  hashtag patterns, strict integer parsing, address lookups).
* ``geopulse.operators`` - ``DataFrame -> DataFrame`` steps that work on batch
  and streaming input alike.
* ``geopulse.sources`` - tables, topics (Kafka or a directory of files) and
  file formats.
* ``geopulse.streaming`` - the three stream stages, the fused stream, the raw
  archive and the helpers that run them with checkpoints.
* ``geopulse.plans`` - ready-made jobs over a folder of tables, one function
  ``(spark, base_dir) -> DataFrame`` per report.
"""

__version__ = "0.1.0"
