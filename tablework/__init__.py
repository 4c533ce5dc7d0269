"""Table work on Spark: typed ingestion of dated file drops and nested documents,
rule-based cleaning, reshaping, keyed upserts, partition overwrites, versioned
snapshots and the reports built on them.

The library is organised as:

* ``sources``    readers and writers for feeds, landing folders and documents
* ``functions``  column expressions for lenient parsing and text rules
* ``operators``  DataFrame-to-DataFrame building blocks (upserts, ranking,
                 unpivoting, document folding, data checks, versioned tables)
* ``plans``      the domain pipelines composed from those operators: racing,
                 clinic, stock, grades and hiring
* ``streaming``  file-stream ingestion of landing folders
* ``jobs``       ready-to-run jobs that take a folder of Parquet tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
