"""trisketch: triangle counting and Count Sketch frequency analytics on Spark.

Graph operators count triangles exactly or estimate them by vertex colouring
and random edge partition; frequency operators build mergeable Count Sketches
and exact statistics of item streams, in batch and in Structured Streaming.
Every operator is a function from DataFrames to DataFrames built from Spark's
built-in expressions.
"""

__version__ = "0.1.0"
