"""librarium: a PySpark library for a book-catalog lake.

Raw catalog dumps and the lookup service's answers go in; Bronze records,
the Silver book table and the Gold rollups come out, together with the
catalog, lookup-monitoring and ratings jobs built on them.  ``librarium.queries``
lists every job as a function of (spark, table folder); ``librarium.plans``
holds them as DataFrame functions.
"""

__version__ = "0.1.0"
