"""Spark-native analytics for student records and institution surveys.

The package cleans messy text extracts, merges institution surveys into one
wide outcomes table, audits address states against ZIP codes, validates and
loads student-record tables, and profiles students who leave between terms.
Every job is a composition of DataFrame operations, so Catalyst plans it and
the work spreads over the cluster.

Subpackages:

* ``functions`` - ``Column -> Column`` building blocks (missing tokens, numeric
  parsing, term labels, text and ZIP helpers).
* ``sources`` - table and CSV readers and writers, versioned table storage.
* ``operators`` - reusable ``DataFrame -> DataFrame`` operators (lookups,
  constraint checks, deduplication, sampling, components).
* ``plans`` - the jobs themselves, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs over arriving enrollment records.
"""

__version__ = "0.1.0"
