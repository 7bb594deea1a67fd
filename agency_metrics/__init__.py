"""Spark DataFrame operators and jobs for insurance sales reporting.

The package cleans raw policy and branch-expense exports, rolls policy
transactions up per relationship manager (RM) and month, joins them to
payroll, scores RM efficiency, ranks branches by segment-weighted results
and splits reports by branch.  Every job is a declarative Spark plan built
from ``pyspark.sql.functions``; Python runs inside tasks only to decode
``.xlsx`` workbooks.

Layout:

* ``functions``  - ``Column -> Column`` rules (ids, amounts, dates, months, codes)
* ``operators``  - ``DataFrame -> DataFrame`` steps (filters, rollups, reshapes, joins, windows)
* ``sources``    - table, CSV and workbook readers and the writers
* ``plans``      - end-to-end jobs, each with a ``(spark, tables_dir)`` entry
* ``streaming``  - Structured Streaming ingest and rollups
"""

__version__ = "0.1.0"
