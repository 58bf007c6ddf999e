"""Table-building plans: staging, star schema, delinquency, reports, quality and refresh."""
