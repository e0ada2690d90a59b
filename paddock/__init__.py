"""paddock: a Spark-native results warehouse for season-based motor racing.

The package loads landed API pages into typed tables without creating
duplicates, models them as a star schema, checks keys and relationships, and
computes championships, standings, streaks, ratings and reports as
``DataFrame -> DataFrame`` functions that run unchanged from a laptop to a
large cluster.

Layout:

* ``paddock.sources``   reading tables and landed pages, JDBC export
* ``paddock.functions`` shared column expressions (names, exact ratios, eras)
* ``paddock.operators`` reusable building blocks (top-1, ranks, streaks, keyed append, graph iterations)
* ``paddock.plans``     the marts, analyses, checks, loads and models
* ``paddock.streaming`` Structured Streaming versions of the incremental jobs
* ``paddock.jobs``      one ``(spark, root) -> DataFrame`` entry point per job
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
