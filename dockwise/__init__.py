"""dockwise: bike-share operations analytics on Spark.

Loads the operator's delivered text files (trips, stations, fleet, hourly
weather) into all-text raw tables, types them into a star schema, checks their
quality and answers the operational questions (busiest stations, weather
effects, fleet usage, stock-outs) as DataFrame jobs.
"""

__version__ = "0.1.0"
