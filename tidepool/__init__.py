"""tidepool: Spark-native analytics over archives of social-media posts.

An archive is JSON text, one activity per line, as a collector delivers it.
The library parses it once into typed activities (setting bad lines aside),
then selects, counts, searches, tokenizes and normalizes posts and builds the
weighted who-mentions-whom graph, all as DataFrame transformations that Spark
plans and distributes.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
