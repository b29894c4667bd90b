"""favorank: favourite-item analytics over large rating logs, built on Spark.

Given a catalogue of movies and a log of user ratings, favorank picks each
user's favourite movie with a reproducible tie rule, counts how many users
favour each title, and reports the titles grouped by that count.  Around that
report it offers the ingest of raw CSV export lines, data-quality profiles,
approximate estimates, an incremental refresh and Structured Streaming jobs.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes down the work and
no rows pass through Python on the hot paths.

Sub-packages:

``functions``  column expressions (rating parsing, tie orders, text forms)
``sources``    table and text-line readers, and the text and stage sinks
``operators``  the table-level operators (parse, dedupe, favourites, ...)
``plans``      end-to-end jobs composed from the operators
``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
