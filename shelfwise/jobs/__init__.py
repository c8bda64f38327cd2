"""Jobs over a lake folder.

Each job is a function ``job(spark, root)`` that reads the tables it needs
from ``root`` (one Parquet dataset per table, ``<root>/<table>.parquet``),
composes the operators and returns the result as a DataFrame.  Jobs that
write outputs write them under a fresh folder of the session's work root
(see ``shelfwise.session``).  Where a job's result can be stated in plain
SQL, the module keeps that SQL next to it as a constant, used by the tests
as an independent statement of the expected rows.
"""
