"""Detect rain systems: clusters of wet days connected in space and time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    date_sub,
    struct,
)

from vanehouse.operators.components import connected_components
from vanehouse.operators.joins import join_lookup
from vanehouse.operators.proximity import find_neighbouring_cells, with_cell
from vanehouse.operators.weather import city_days
from vanehouse.session import checkpoint_dataframe

WET_DAY_MM = 5
NEIGHBOUR_KM = 25.0


def find_rain_systems(
    hourly: DataFrame,
    cities: DataFrame,
    wet_day_mm: float = WET_DAY_MM,
    neighbour_km: float = NEIGHBOUR_KM,
) -> DataFrame:
    """Return each city's wet days with the origin and size of the rain system they belong to.

    Wet days are connected if they occur in the same city on consecutive dates, or in neighbouring
    cities on the same date. The graph is built on grid cells instead of cities, so a dense cluster
    of cities is a single node rather than a clique.
    """
    wet_days = city_days(hourly).where(col("precipitation_sum") >= wet_day_mm)
    wet_days = checkpoint_dataframe(
        with_cell(wet_days.join(cities, "city_id"), neighbour_km).select(
            "city_id", "forecast_date", "precipitation_sum", "point", "cell"
        )
    )
    date = col("forecast_date")
    previous_date = date_sub("forecast_date", 1)
    space_edges = find_neighbouring_cells(wet_days, within="forecast_date").select(
        _node_id(date, "cell").alias("node"),
        _node_id(date, "other_cell").alias("neighbour"),
    )
    next_days = wet_days.select("city_id", date_add(date, 1).alias("forecast_date"))
    time_edges = wet_days.join(
        next_days, ["city_id", "forecast_date"], "left_semi"
    ).select(
        _node_id(date, "cell").alias("node"),
        _node_id(previous_date, "cell").alias("neighbour"),
    )
    components = checkpoint_dataframe(
        connected_components(space_edges.union(time_edges.distinct()))
    )

    nodes = wet_days.withColumn("node", _node_id(date, "cell"))
    members = checkpoint_dataframe(
        join_lookup(nodes, components, ["node"], ["city_id"], "left").select(
            "city_id",
            date,
            "precipitation_sum",
            coalesce("component", "node").alias("system"),
        )
    )
    origin = F.min(struct(date, "city_id"))
    systems = members.groupBy("system").agg(
        origin["forecast_date"].alias("origin_date"),
        origin["city_id"].alias("origin_city_id"),
        count("*").alias("system_size"),
    )
    return join_lookup(members, systems, ["system"], ["city_id", "forecast_date"]).drop(
        "system"
    )


def _node_id(date: Column, cell: str) -> Column:
    return concat_ws(" ", *(col(cell)[axis] for axis in "xyz"), date)
