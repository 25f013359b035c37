"""freshet: an incremental new-record feed on Spark.

A collector runs a grid of searches against job boards (or answers them from a
table of postings already landed), merges the hits, keeps the first copy of every
URL within a run, drops undated rows, and publishes only the postings whose URL
has never been seen before, carrying a ledger of seen URLs from run to run.

Layout:

* ``sources``   -- table, CSV-snapshot and ledger readers and writers
* ``functions`` -- column expressions (search phrase, snapshot names, NA tokens)
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, search,
  ledger, history, reports)
* ``plans``     -- named jobs that read a folder of tables and return a result
* ``streaming`` -- Structured Streaming forms of the collector
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
