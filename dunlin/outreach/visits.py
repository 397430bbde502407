"""Geospatial analyses of field visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.geo import distance_km, has_gps_fix
from dunlin.operators.grid import label_connected_regions
from dunlin.operators.quantiles import with_medians
from dunlin.sources.schemas import LEAD
from dunlin.sources.storage import pin

DISTANCE_THRESHOLD_KM = 5.0
MIN_VISITS = 3

# A grid cell spans 1/50 of a degree, about 2 km from north to south.
CELLS_PER_DEGREE = 50


def distant_visits(
    visits_df: DataFrame,
    threshold_km: float = DISTANCE_THRESHOLD_KM,
    min_visits: int = MIN_VISITS,
) -> DataFrame:
    """Return visits logged far from the lead's usual location, which suggests they were entered at the office.

    The usual location is the median position, which is robust to the outlier visits themselves.
    """
    geolocated_df = (
        _filter_geolocated(visits_df)
        .filter(F.col(LEAD).isNotNull())
        .select(LEAD, "visited_at", "outcome", "lat", "lon")
    )
    with_medians_df = with_medians(
        geolocated_df, LEAD, {"usual_lat": "lat", "usual_lon": "lon"}, size="visits"
    )
    distances_df = with_medians_df.withColumn(
        "distance_km",
        distance_km(*map(F.col, ("lat", "lon", "usual_lat", "usual_lon"))),
    )
    return distances_df.filter(
        (F.col("visits") >= min_visits) & (F.col("distance_km") > threshold_km)
    ).drop("visits")


def visit_zones(visits_df: DataFrame, min_visits: int = MIN_VISITS) -> DataFrame:
    """Return grid cells with at least `min_visits` visits, each with its zone (connected component) and zone size."""
    cell_groups = _filter_geolocated(visits_df).groupBy(
        F.floor(F.col("lat") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
        F.floor(F.col("lon") * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
    )
    dense_cells_df = cell_groups.agg(F.count("*").alias("visits")).filter(
        F.col("visits") >= min_visits
    )

    min_y = -90 * CELLS_PER_DEGREE
    min_x = -180 * CELLS_PER_DEGREE
    regions_df = label_connected_regions(
        dense_cells_df, F.col("cell_y") - min_y, F.col("cell_x") - min_x
    )
    cell_zones_df = pin(
        regions_df.select(
            *dense_cells_df.columns,
            (F.col("region_y") + min_y).cast("int").alias("zone_y"),
            (F.col("region_x") + min_x).cast("int").alias("zone_x"),
        )
    )
    zone_keys = ["zone_y", "zone_x"]
    zone_sizes_df = cell_zones_df.groupBy(*zone_keys).agg(
        F.count("*").alias("zone_cells"), F.sum("visits").alias("zone_visits")
    )
    return cell_zones_df.join(zone_sizes_df, zone_keys).select(
        *cell_zones_df.columns, "zone_cells", "zone_visits"
    )


def _filter_geolocated(visits_df: DataFrame) -> DataFrame:
    return visits_df.filter(has_gps_fix(F.col("lat"), F.col("lon")))
