"""shelfwise: book-retail sales analytics as Spark DataFrame jobs.

The package ingests the retail feeds (catalogue, listing map, price changes,
daily unit sales, daily page views, best-seller rank scrapes and raw workbook
rows), audits and cleans them, and answers the business reports over them.

Layout:

* ``schemas``     -- typed schemas of every feed and layer table
* ``sources``     -- readers and writers: feeds, workbooks, CSV, layers
* ``functions``   -- column functions (text normalisation, parsing, rounding)
* ``operators``   -- reusable DataFrame operators (duplicates, k-th value, ...)
* ``plans``       -- the reports and jobs, as DataFrame-in, DataFrame-out code
* ``streaming``   -- Structured Streaming forms of the ingest and cleaning jobs
* ``jobs``        -- one ``(spark, folder)`` entry point per report or job
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "streaming", "jobs"]
