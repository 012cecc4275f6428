"""curbwise: parking-violation analytics on Spark.

Cleans and deduplicates geolocated violation records, scores each for its
likely impact on traffic, ranks 150 m grid zones for enforcement, tags zones
against a road graph, reports on time patterns, stations and repeat
offenders, forecasts zone-hour impact with MLlib and plans patrol tours.
"""

__version__ = "0.1.0"
