"""gaugeworks: collect, align and load monitoring-station time series on Spark.

Stations publish two exports per poll, water level and rainfall, as HTML
pages or as cell files.  The library turns them into typed readings, joins
rain onto level by station, poll and time text, isolates broken stations,
loads the result insert-only and reports on the stored history.

Subpackages:

* ``sources``   fixed-schema readers, HTML table extraction, fetching, JDBC
* ``functions`` column expressions: cell cleaning, number and time parsing
* ``operators`` DataFrame transformations (cleaning, alignment, loading, stats)
* ``plans``     whole jobs composed from the operators (collection, reports)
* ``streaming`` restartable Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
