"""End-to-end jobs over a folder of input tables.

Each job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads the raw tables
it needs from ``data_dir`` and returns its result lazily; companion ``write_*`` functions
run the job and store its output.  SQL constants beside a job state the same result in
plain SQL over the raw tables, used to test the Spark plan.
"""
