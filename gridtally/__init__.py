"""gridtally: smart-meter usage pricing and peer comparison on Apache Spark.

Readings arrive as comma-separated text on message topics or in a drop
directory, or already landed with types.  Each reading is priced by its
tariff, compared with the average cost of its zip code in the same
micro-batch or 5-second ingestion-time window, flagged when it costs more,
and stored as JSON documents, wide-column cells and text lines.

Every step is a DataFrame transformation shared by batch and Structured
Streaming jobs; see ``gridtally.plans`` for the runnable jobs.
"""

__version__ = "0.1.0"
