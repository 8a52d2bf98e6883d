"""Built-in jobs that read from the landing zone, with one package per source category.

Each job takes a SparkSession and the landing directory and returns its result. Jobs that write tables
also accept a ``warehouse``; rerunning with the same warehouse resumes from the previous run. If it is
omitted, the job writes to a new directory under ``spark.checkpoint.dir``.

Each package's ``expected_sql`` module provides DuckDB reference queries for the tests.
"""

from ingestlib.jobs import analytics, codehost, crm, helpdesk, ingestion, maps, payments

PACKAGES = (analytics, codehost, crm, helpdesk, ingestion, maps, payments)
JOBS = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
