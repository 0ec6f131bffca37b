"""triplake: a Spark-native medallion pipeline for streamed taxi-trip events.

Raw JSON messages become a bronze table (every message, parsed, flagged and keyed),
a silver table (validated rows, one per trip) and gold aggregates. The same
DataFrame operators run in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
