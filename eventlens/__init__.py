"""eventlens: conflict-event analytics as Spark DataFrame jobs.

The package conforms raw provider feeds into one event table and a
day-by-region panel, derives keyword, actor, history and text features,
trains and evaluates fatality classifiers and severity regressors, and
publishes a ranked event feed with headline indicators.

Layout:

- ``functions``: column-expression builders (rules, dates, numbers, text, JSON-ish lists, geography).
- ``sources``: readers, landing jobs and sinks.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs that take ``(spark, root)`` and return a DataFrame.
- ``streaming``: incremental landing of new raw files.
"""

__version__ = "0.1.0"
