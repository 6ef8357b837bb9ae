"""emberline: incident records loaded, kept current and summarized with Spark.

Reads a bulk CSV export and a JSON change feed of fire incident records into a typed fact
table, keeps it current with keyed upserts (batch or Structured Streaming), generates a
calendar with US holiday and weekend flags, builds daily count marts by area, and
reports key quality, load audits and run history, all with the DataFrame API.
"""

__version__ = "0.1.0"
