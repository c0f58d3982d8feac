"""sitepulse: web-traffic and payment analytics on Spark.

The package turns raw access-log lines into keyed daily visit tables enriched
with location and browser, reports visits by region, browser and more, keeps
running payment totals with Structured Streaming, maintains sparse keyed cell
tables, and loads typed delimited text.  Every job is written with the
DataFrame and Spark SQL API so Catalyst plans the work.

Layout:

* ``functions`` - column expressions (time parsing, row keys, user agents, ...)
* ``sources``   - readers and writers at the edges (raw lines, stores, queues)
* ``operators`` - DataFrame -> DataFrame building blocks (collapse, joins, ranks)
* ``plans``     - end-to-end jobs over a folder of input tables
* ``streaming`` - Structured Streaming jobs and their idempotent sinks
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
