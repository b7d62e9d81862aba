"""Spark jobs for crawler-log analytics, windowed stream moments and link analysis.

Every public function takes and returns DataFrames (or writes them), so the
work stays inside Spark's optimizer and runs the same on a laptop or a cluster:

* ``tributary.operators`` - log parsing, log questions, window counts,
  frequency moments and graph ranking as DataFrame transformations;
* ``tributary.sources`` - readers and writers for the stored forms of the
  tables (text, CSV, JSON Lines, Parquet by client, JDBC, document stores,
  edge lists, message topics);
* ``tributary.streaming`` - Structured Streaming forms of the window and
  relay jobs, with checkpoints so a restart neither loses nor repeats output;
* ``tributary.plans`` - end-to-end jobs of ``(spark, tables_dir)`` that read
  the stored tables and return a result DataFrame;
* ``tributary.functions`` - column expressions shared by the operators.
"""

__version__ = "0.1.0"
