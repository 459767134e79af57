"""Sensor-reading, control-stream, word-stream and delimited-text jobs on Spark.

* ``sources`` and ``sinks``: declared table schemas; text, CSV, literal,
  file and topic sources; text and delimited-text sinks.
* ``functions``: column expressions (Java-style split and trim, tokenizers,
  strict number parsing, string hashing, window arithmetic).
* ``operators``: cleaning, windows, chunked running aggregates, as-of
  lookups, interval merging, partition layout and user-function hooks.
* ``plans``: the named jobs, each ``(spark, base_dir) -> DataFrame``, and
  jobs that publish tables and files.
* ``streaming``: the stream forms, on Structured Streaming with checkpoints.
"""
