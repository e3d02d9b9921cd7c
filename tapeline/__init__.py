"""Trade and quote analytics on Spark.

The package turns raw exchange feed lines (CSV and JSON, trades and quotes
mixed) into typed events, applies late corrections, publishes daily trade and
quote tables and enriches every quote with the latest trade price, that
trade's moving average and the bid and ask movement from the prior close.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own operators; I/O lives in :mod:`tapeline.sources`, end-to-end jobs
in :mod:`tapeline.plans` and incremental jobs in :mod:`tapeline.streaming`.
"""

__version__ = "0.1.0"
