"""marquee: subscription-video reporting and document retrieval as Spark jobs.

The package turns viewing sessions, subscriber profiles and a title catalog
into published report partitions (churn, daily, weekly and monthly
leaderboards), checks them against declared quality rules, and keeps a
searchable chunk index of saved job files together with the structured
records pulled out of assistant replies.

Layout:

* ``sources``   - reading tables, parameterised SQL and document folders
* ``functions`` - Column-level helpers (dates, words, JSON members)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - the reports, their publishing, backfills and entry points
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
