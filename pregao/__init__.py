"""Spark jobs for a fundamentals-driven stock screen and its chat bot.

The package turns raw company statements, daily quotes and a market index
into a per-company quarterly panel, derives sign-aware growth features and
market-relative labels, trains and evaluates classifiers with Spark MLlib,
and values the resulting picks against the index.  A smaller part answers
chat-bot updates, in batch and as Structured Streaming jobs.

Sub-packages:

* ``sources``   -- typed readers, ingest jobs with quarantine, sinks.
* ``functions`` -- column expressions (tickers, dates, growth, labels, text).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``ml``        -- feature matrices, classifiers, tuning and metrics.
* ``plans``     -- the named jobs, each a function of ``(spark, base_dir)``.
* ``streaming`` -- the bot update streams.
"""

__all__ = ["functions", "operators", "ml", "plans", "sources", "streaming"]
