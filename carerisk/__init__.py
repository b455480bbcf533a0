"""carerisk: hospital readmission-risk analytics on Apache Spark.

The package turns raw, string-typed hospital quality records (as a paged
public API delivers them) into a validated star schema, answers the
readmission-risk analyses over it, serves the data behind a risk dashboard,
and trains a risk-tier classifier -- all as DataFrame, SQL, MLlib and
Structured Streaming jobs.

Layout:

* ``sources``   -- raw table scans, captured API pages, snapshot sinks, CSV.
* ``functions`` -- column expressions: cleaning, parsing, exact rounding.
* ``operators`` -- reusable DataFrame operators (latest snapshot, top-k, ...).
* ``plans``     -- the jobs: star load, analyses, reports, dashboard, model.
* ``streaming`` -- incremental versions of the loads and reports.
"""

__version__ = "0.1.0"
