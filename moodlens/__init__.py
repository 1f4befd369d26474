"""moodlens: sentiment analytics on tables and streams of social posts, built on Spark.

The package is organised by what a piece of code operates on:

* ``functions``  Column -> Column helpers (link removal, tokens, scoring, labels).
* ``sources``    readers with declared schemas, first-arrival dedupe, CSV and feed decoding.
* ``operators``  DataFrame -> DataFrame building blocks (sentences, keyword matching,
                 search, statistics, post-level rollups).
* ``models``     feature pipeline, classifiers and model selection on Spark ML.
* ``plans``      whole jobs that read tables from a folder and return result tables.
* ``streaming``  Structured Streaming jobs with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"
