"""ledgerlake: a lending-data warehouse on Apache Spark.

Raw loan snapshots and payment events go in as text; typed, deduplicated
staging tables with their rejects, a star schema, a delinquency report, data
quality checks and row accounting come out.
"""
