from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_column

# Mean Earth radius used for great-circle distances.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(as_column(lat1)), F.radians(as_column(lat2))
    dlat = p2 - p1
    dlon = F.radians(as_column(lon2)) - F.radians(as_column(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
