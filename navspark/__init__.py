"""navspark: fund and portfolio-company NAV analytics on Spark.

The package turns raw fund-administrator extracts into a deduplicated star
schema, computes net asset value per fund and per company (by ownership share
and by pro-rata allocation), and checks every layer with data-quality rules.

Layout:

* ``sources``   -- declared schemas, extract readers, table writers.
* ``functions`` -- column expressions (text cleaning, exact decimal arithmetic).
* ``operators`` -- reusable DataFrame operators (keep-latest, as-of, checks).
* ``plans``     -- the pipeline: staging, star schema, NAV marts, reports,
                   quality checks and the jobs that read tables from a folder.
* ``streaming`` -- incremental and Structured Streaming maintenance of the facts
                   and marts as extract files arrive.
"""

__version__ = "0.1.0"
