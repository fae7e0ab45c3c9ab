"""streamtables: event-stream analytics as Spark DataFrame jobs.

Operators take and return DataFrames and work the same on tables and on
streams; ``streamtables.plans`` composes them into the ready-made jobs
(word counts, clickstreams, ratings, sensor readings, stock ticks,
transactions, departments and ad attribution).
"""

__version__ = "0.1.0"
