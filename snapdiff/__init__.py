"""snapdiff: daily snapshot change tracking on Spark DataFrames.

The library turns scraped listings (job cards and stored web pages) into
daily snapshots, compares each snapshot with the one before it, keeps a
re-runnable change log and publishes aggregates for dashboards.

Layout:

* ``functions``  - column expressions (text normalisation, HTML fields,
  URLs, salaries, locations, dates).  Pure, JVM-side, codegen friendly.
* ``operators``  - generic DataFrame operators (snapshot, diff, history,
  spells, connected components, MinHash candidate search).
* ``sources``    - readers and writers (Parquet/CSV/JSON partitions, HTML
  folders, JDBC).
* ``plans``      - the project's jobs over its tables, each a function of
  ``(spark, data_dir, **params)`` returning a DataFrame.
* ``streaming``  - Structured Streaming jobs over arriving records.
"""

__version__ = "0.2.0"
