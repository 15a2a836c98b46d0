"""tidepool: market-trade, social-post, chat and keyed-table analytics on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs on a batch table and on a streaming
DataFrame.  ``tidepool.plans`` wires the functions to named input tables and
is what a scheduler calls; ``tidepool.streaming`` runs the streaming forms.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
