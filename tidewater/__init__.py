"""tidewater: declarative streaming ETL and analytics on Spark DataFrames.

A job reads a topic of JSON or delimited messages, decodes it against a declared
schema, diverts undecodable messages to a dead-letter topic, runs one SQL step
over the decoded stream and registered side tables, and delivers the result to
one or more sinks (files, topics, relational tables, search indexes).
"""

__version__ = "0.1.0"
