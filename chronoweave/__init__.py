"""chronoweave: Spark-native analytics for logs, traces and time intervals.

The package is a set of plain functions over DataFrames and Columns:

* ``functions``  - Column expressions (JSON fields, ``<key=value>`` tags,
  log time parsing, interval predicates and array folds).
* ``operators``  - DataFrame transformations (span pairing, interval merge
  and covered length, sweeps, windows, de-duplication, matching).
* ``sources``    - readers and writers (Kafka, JSON lines, tables, console,
  key-based upsert tables).
* ``plans``      - batch jobs that read raw tables and return results.
* ``streaming``  - Structured Streaming jobs built from the same operators.
"""

__version__ = "0.1.0"
