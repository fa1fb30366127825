"""The trip-flow graph between locations: importance ranks and connected groups.

Loaded trips with both location ids are edges from pickup to dropoff location,
weighted by the number of trips. The edge table is aggregated first, so the
iterations run over one row per location pair, never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.operators.graph import connected_components, pagerank
from tripstats.plans.duckdb_sql import with_loaded_trips
from tripstats.plans.ingest import tagged_trips
from tripstats.services import ALL_SERVICES
from tripstats.session import stored_once


def flow_edges(trips: DataFrame) -> DataFrame:
    """Directed edges (src, dst, weight = trips) between locations; self-loops kept."""
    both = trips.where(F.col("pickup_location_id").isNotNull()
                       & F.col("dropoff_location_id").isNotNull())
    return both.groupBy(F.col("pickup_location_id").alias("src"),
                        F.col("dropoff_location_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))


def zone_flow_pagerank(trips: DataFrame) -> DataFrame:
    ranks = pagerank(stored_once(flow_edges(trips), "flow-edges"))
    return ranks.select(F.col("node").alias("location_id"), "rank")


def zone_flow_connected_components(trips: DataFrame) -> DataFrame:
    comps = connected_components(stored_once(flow_edges(trips), "flow-edges"))
    return comps.select(F.col("node").alias("location_id"), F.col("component").alias("component_id"))


def run_zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped random-walk importance of every location in the trip-flow graph."""
    return zone_flow_pagerank(tagged_trips(spark, data_dir, ALL_SERVICES))


def run_zone_flow_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of locations in the undirected trip-flow graph."""
    return zone_flow_connected_components(tagged_trips(spark, data_dir, ALL_SERVICES))


# Connected components in plain SQL over the raw tables (DuckDB test oracle) ------

ZONE_FLOW_CONNECTED_COMPONENTS_SQL = with_loaded_trips("""
  , e AS (SELECT pickup_location_id AS a, dropoff_location_id AS b FROM loaded_trips
          WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL),
  links AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
  nodes AS (SELECT a AS node FROM links),
  reach(node, comp) AS (
    SELECT node, node FROM nodes
    UNION SELECT l.b, r.comp FROM reach r JOIN links l ON l.a = r.node)
  SELECT node AS location_id, min(comp) AS component_id FROM reach GROUP BY node""").replace(
    "WITH ", "WITH RECURSIVE ", 1)
