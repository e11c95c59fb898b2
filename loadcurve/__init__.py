"""Smart-meter analytics on Spark.

Raw landing files and industry flow files become one partitioned readings
table; daily, weekly and monthly rollups stay current as new and late data
arrives; outages, anomalies, forecasts and cost and weather reports are
computed for all meters at once with DataFrame operations.

Layout:
    functions/  column expressions (calendar fields, value parsing, tariffs, flags)
    sources/    table readers and writers (zones, stores, warehouse)
    operators/  DataFrame -> DataFrame operators
    plans/      jobs that read a folder of tables and return a result DataFrame
    streaming/  incremental jobs on Structured Streaming
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
