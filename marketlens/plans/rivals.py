"""Each seller's nearest competitor in every category that they sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.keys import pad_zip
from marketlens.operators.aggregates import geo_centroids
from marketlens.operators.joins import translate_category
from marketlens.plans.fact_sql import padded_zip, zip_centroids_sql
from marketlens.session import materialize, release
from marketlens.sources.raw import read_raw_tables

EARTH_RADIUS_KM = 6371.0
# Sides of the grid's cells, for an earth of radius 1. The last cells are as long as its diameter.
CELLS = (1 / 1024, 1 / 256, 1 / 64, 1 / 16, 1 / 4, 2.0)


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance on a sphere of the earth's mean radius."""
    h = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lng2 - lng1) / 2), 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def nearest_places(places: DataFrame) -> DataFrame:
    """For each place (category, lat, lng, first), the nearest other one of the category: rival_id and distance_km.

    The search goes over grids of growing cells in space. A place looks into its own cell and the
    26 around it, which hold all that is nearer than a cell's side. Only places that find nothing so near go
    on to the next grid; they are far apart, so few of them share its larger cells. Places
    without any other in their category are left out.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    places = materialize(places.withColumns(axes), "places")
    open_places, found = places, []
    for side in CELLS:
        cell = {f"c{a}": F.floor(F.col(a) / side) for a in axes}
        near = {f"c{a}": F.explode(F.sequence(F.col(f"c{a}") - 1, F.col(f"c{a}") + 1)) for a in axes}
        asking = open_places.withColumns(cell)
        for name, cells in near.items():
            asking = asking.withColumn(name, cells)
        others = places.withColumns(cell).select(
            "category", *cell, F.col("lat").alias("lat2"), F.col("lng").alias("lng2"), F.col("first").alias("rival_id")
        )
        km = great_circle_km(F.col("lat"), F.col("lng"), F.col("lat2"), F.col("lng2")).alias("distance_km")
        pairs = asking.join(others, ["category", *cell]).where("lat != lat2 OR lng != lng2")
        best = pairs.select("category", "lat", "lng", F.struct(km, "rival_id").alias("best"))
        best = best.groupBy("category", "lat", "lng").agg(F.min("best").alias("best"))
        # The straight line through the earth is shorter than the way on its surface.
        chord = 2 * F.sin(F.col("best.distance_km") / (2 * EARTH_RADIUS_KM))
        best = materialize(best.where((chord < side) | F.lit(side == CELLS[-1])), "nearest-places")
        found.append(best)
        left = materialize(open_places.join(best, ["category", "lat", "lng"], "left_anti"), "places-left")
        if open_places is not places:
            release(open_places)
        open_places = left
        if left.isEmpty():
            break
    out = found[0]
    for best in found[1:]:
        out = out.union(best)
    return out.select("category", "lat", "lng", "best.*")


def nearest_rivals(offers: DataFrame) -> DataFrame:
    """One row per seller and category of ``offers`` (seller_id, category, lat, lng, once each) with the nearest other seller.

    Among equally near ones the lowest id counts. Sellers at one place have distance 0, so only
    the first two of a place matter, however many it has. Without a rival both columns are null.
    """
    place = ["category", "lat", "lng"]
    offers = materialize(offers, "offers")
    firsts = offers.groupBy(*place).agg(F.min("seller_id").alias("first"))
    seconds = offers.join(firsts, place).where("seller_id > first").groupBy(*place).agg(F.min("seller_id").alias("second"))
    away = nearest_places(firsts.select(*place, "first"))
    here = F.when(F.col("seller_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    found = offers.join(firsts, place).join(seconds, place, "left").join(away, place, "left")
    return found.select(
        "seller_id", "category", F.when(F.col("second").isNull(), F.col("rival_id")).otherwise(here).alias("rival_id"),
        F.when(F.col("second").isNull(), F.col("distance_km")).otherwise(0.0).alias("distance_km"),
    )


def nearest_rival_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest competitor of each seller in each category, by the centres of their zip areas."""
    raw = read_raw_tables(spark, data_dir, ("order_items", "products", "category_translation", "sellers", "geolocation"))
    sold = raw["order_items"].select("seller_id", "product_id").distinct().join(raw["products"], "product_id", "left")
    sold = translate_category(sold, raw["category_translation"], target_col="category").select("seller_id", "category").distinct()
    sellers = raw["sellers"].select("seller_id", pad_zip("seller_zip_code_prefix").alias("zip")).distinct()
    places = geo_centroids(raw["geolocation"]).select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng")
    )
    return nearest_rivals(sold.join(sellers.join(places, "zip"), "seller_id").select("seller_id", "category", "lat", "lng"))


NEAREST_RIVAL_SELLER_SQL = f"""
WITH places AS (SELECT seller_id, geolocation_lat AS lat, geolocation_lng AS lng
                FROM (SELECT DISTINCT seller_id, {padded_zip('seller_zip_code_prefix')} AS zip FROM sellers) s
                JOIN ({zip_centroids_sql()}) g ON zip = geolocation_zip_code_prefix),
offers AS (SELECT DISTINCT i.seller_id, coalesce(product_category_name_english, p.product_category_name, 'Unknown') AS category,
                  lat, lng
           FROM order_items i JOIN places USING (seller_id) LEFT JOIN products p USING (product_id)
           LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
pairs AS (SELECT a.seller_id, a.category, b.seller_id AS rival_id, 2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS km
          FROM offers a JOIN offers b ON a.category = b.category AND a.seller_id != b.seller_id)
SELECT o.seller_id, o.category, arg_min(rival_id, row(km, rival_id)) AS rival_id, min(km) AS distance_km
FROM offers o LEFT JOIN pairs p ON o.seller_id = p.seller_id AND o.category = p.category GROUP BY 1, 2
"""
