"""rowsift: find, measure and repair bad records in large tables with Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``rowsift.functions`` - column expressions that parse dirty text (numbers,
  dates, whitespace) the way each rule set reads it;
* ``rowsift.sources`` - readers and writers (Parquet tables, landed CSV text);
* ``rowsift.operators`` - row flagging, audits, remediation, profiles,
  duplicate detection, fault injection and entity resolution;
* ``rowsift.plans`` - whole jobs and named queries over a folder of tables;
* ``rowsift.streaming`` - the row-local checks and deduplication as
  Structured Streaming jobs, plus an incremental clean-table merge.
"""

__version__ = "0.1.0"
