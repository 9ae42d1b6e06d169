"""Ready-made jobs over a folder of tables.

Each job is a function ``(spark, base_dir) -> DataFrame``; ``base_dir`` holds
one ``<table>.parquet`` per table. Jobs that run a stream replay the stored
topic with an ``availableNow`` trigger into a fresh folder under the shared
checkpoint root, then return the result read back from what the stream wrote.
"""
