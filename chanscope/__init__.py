"""chanscope: Spark jobs for discovering, ranking and collecting public channels.

The package turns the raw tables of a social-media collector (channel listings,
captured messages, recommendation sightings, message-bus records, video comments)
into the collector's state: a registry of channels with in-degrees, distances from
the keyword seeds and a collection priority; forward and link edge tables;
pseudonymised exports; evolving lake tables; and labelled comment archives.

Every job is a DataFrame transformation.  ``operators`` holds the building blocks,
``functions`` column-level helpers, ``sources`` readers and writers, ``plans`` the
runnable jobs over a folder of tables, and ``streaming`` the Structured Streaming
forms of the incremental jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
