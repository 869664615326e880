"""rowsmith: build related test tables from column-spec sheets on Spark.

A spec sheet describes each wanted column (type, primary key, foreign key,
list of values, range, default).  rowsmith turns such sheets into tables with
unique keys and valid references, reproducibly from a seed under any
partitioning, injects a chosen share of invalid rows, checks keys of existing
tables and reads and writes delimited files.  Everything runs as Spark
DataFrame plans; randomness is a seeded hash of the row id, never rand().

Packages:

* ``functions`` - column expressions: the seeded draw, value generators and
  text parsers.
* ``sources`` - readers of spec sheets, list files, run settings and
  delimited files, and the delimited writer.
* ``operators`` - key domains, dense indexes, foreign-key operators,
  invalid-row injection, latest-row merges and table profiles.
* ``plans`` - whole jobs: catalog of a sheet, database generation, audits
  and export checks.
* ``streaming`` - Structured Streaming versions of the merges and checks.
* ``jobs`` - one function of ``(spark, folder)`` per job, reading the input
  tables of that folder.
"""

__version__ = "0.1.0"
