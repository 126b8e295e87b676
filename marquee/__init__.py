"""marquee: box-office chart ingestion and star-schema modelling on Apache Spark.

The library turns stored chart and movie-detail API responses into typed raw
tables, staging views, a movie dimension and daily and weekly fact tables.
Every step is a DataFrame transformation or a Spark SQL model, so the same
code runs on a laptop session and on a large cluster.

Subpackages:

* ``functions`` - column expressions for dirty text: dates, numbers, widths, JSON.
* ``operators`` - DataFrame -> DataFrame steps: envelope parsing, latest-row
  selection, key extraction, detail projection.
* ``sources`` - readers and writers: raw tables, CSV and JSON landing,
  manifests, response replay and live HTTP fetching.
* ``plans`` - the models (staging, dimension, facts), ingestion pipelines,
  audit reports and one entry point per job.
* ``streaming`` - Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
