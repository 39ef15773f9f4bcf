"""semtab: typed-table loading, profiling and merging on Apache Spark.

Tables are plain Spark DataFrames. Every column carries a semantic type
(Numeric, String, Nominal or Date) in its schema metadata; the operators in
``semtab.operators`` infer, check and apply those types, profile columns,
build histograms, page through rows and merge two tables. ``semtab.sources``
reads and writes CSV and ARFF, both as real files and as text lines already
stored in a table. ``semtab.streaming`` keeps results current as rows arrive.
``semtab.plans`` holds ready-made jobs over the student and upload tables.
"""

from semtab.schema import DATE, NOMINAL, NUMERIC, STRING, SemType

__all__ = ["NUMERIC", "STRING", "NOMINAL", "DATE", "SemType"]
