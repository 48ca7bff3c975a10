"""Fixed schemas of the input tables and of the timeline."""

from pyspark.sql import types as T

HUBS = T.StructType([
    T.StructField("hub_id", T.LongType()),
    T.StructField("hub_code", T.StringType()),
    T.StructField("hub_name", T.StringType()),
    T.StructField("hub_lat", T.DoubleType()),
    T.StructField("hub_lon", T.DoubleType()),
])

SHIPMENT_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("hub_id", T.LongType()),
    T.StructField("confirmed_at", T.StringType()),
])

PARCELS = T.StructType([
    T.StructField("parcel_id", T.LongType()),
    T.StructField("label", T.StringType()),
])

PARCEL_ORDERS = T.StructType([
    T.StructField("parcel_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
])

MANIFESTS = T.StructType([
    T.StructField("manifest_id", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("validated", T.IntegerType()),
    T.StructField("origin_hub", T.StringType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("close_lat", T.DoubleType()),
    T.StructField("close_lon", T.DoubleType()),
])

SCANS = T.StructType([
    T.StructField("manifest_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("scanned", T.IntegerType()),
    T.StructField("scanned_at", T.TimestampNTZType()),
])

LATE_SCANS = T.StructType([
    T.StructField("read_id", T.LongType()),
    *SCANS.fields,
    T.StructField("received_at", T.TimestampNTZType()),
])

TICKETS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("rejected", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

OPERATIONAL = {
    "hubs": HUBS,
    "shipment_orders": SHIPMENT_ORDERS,
    "parcels": PARCELS,
    "parcel_orders": PARCEL_ORDERS,
    "manifests": MANIFESTS,
    "scans": SCANS,
}
TICKET_SOURCE = {"tickets": TICKETS}
ALL_INPUTS = {**OPERATIONAL, **TICKET_SOURCE, "late_scans": LATE_SCANS}

FIELD_EVENT = T.StructType([
    T.StructField("manifest_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("event_user", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_source", T.StringType()),
    T.StructField("rejected", T.IntegerType()),
])

TIMELINE = T.StructType([
    T.StructField("route_date", T.DateType()),
    T.StructField("origin_hub", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("route_user", T.StringType()),
    T.StructField("validated", T.IntegerType()),
    T.StructField("manifest_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("event_user", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_source", T.StringType()),
    T.StructField("rejected", T.IntegerType()),
    T.StructField("seq", T.LongType()),
])

TIMELINE_COLUMNS = [f.name for f in TIMELINE.fields]
