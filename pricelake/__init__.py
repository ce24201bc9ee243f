"""pricelake: a Spark-native ETL and analytics library for monthly property price feeds.

Publisher feeds arrive as ``;``-delimited text files (one per city and market,
delivered again and again).  The library lands them as bronze rows, cleans and
types them into silver series, publishes gold tables for every city, keeps those
tables current as files arrive, and answers questions about sale and rent prices
per square metre.

Everything is expressed with the public DataFrame, SQL and Structured Streaming
APIs, so Catalyst plans the work and the cluster executes it.
"""

__version__ = "0.1.0"
