"""Jobs: each takes ``(spark, tables_dir)``, reads the raw tables in that folder and returns one DataFrame.

Beside some jobs sits a ``*_SQL`` constant: the same result written as plain SQL over views
named after the raw tables, used by the test-suite as an independent statement of the job.
"""
