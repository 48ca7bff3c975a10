"""routekit: delivery-route reconstruction on Spark.

Rebuilds, for every delivery route, one ordered and geolocated timeline (start,
deliveries, failed attempts, end, return to hub) from raw manifest, scan,
parcel, order, hub and customer-service ticket tables, plus the audits,
billing and service-time reports built on it.  Every operator is a function
from DataFrames to DataFrames; nothing is collected to the driver.
"""

from routekit.config import RouteConfig
from routekit.sources.tables import Inputs, read_inputs

__all__ = ["RouteConfig", "Inputs", "read_inputs"]
