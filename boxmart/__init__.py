"""A basketball box-score warehouse on Apache Spark.

Landed JSON responses are validated and upserted into staging (``ingest``), modelled as a star schema
(``warehouse``), checked for data quality (``quality``) and read by reports (``marts``) and models (``models``).
``plans`` orchestrates these as scheduled jobs, and ``streaming`` updates tables incrementally as data arrives.
"""
