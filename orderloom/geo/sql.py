"""The geospatial queries in DuckDB SQL, which the tests compare with the Spark versions."""

from orderloom.cleaning.sql import VALID_POINTS, ZIP_LOCATIONS
from orderloom.functions.sql import great_circle_km

CITY_NAME_STANDARDIZE = """
WITH folded AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_city AS spelling,
        trim(regexp_replace(lower(strip_accents(geolocation_city)), ' +', ' ', 'g'), ' ') AS city
    FROM geolocation WHERE zip_prefix IS NOT NULL AND city <> ''
)
SELECT zip_prefix, city, CAST(sum(count(*)) OVER prefix AS BIGINT) AS points,
    count(*) AS city_points, count(DISTINCT spelling) AS spellings,
    count(*) OVER prefix - 1 AS other_names
FROM folded GROUP BY zip_prefix, city WINDOW prefix AS (PARTITION BY zip_prefix)
QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, city) = 1"""

GEO_OUTLIER_POINTS = f"""
WITH points AS (
    SELECT *, median(lat) OVER prefix AS median_lat, median(lng) OVER prefix AS median_lng
    FROM ({VALID_POINTS}) WINDOW prefix AS (PARTITION BY zip_prefix)
)
SELECT zip_prefix, median_lat, median_lng, count(*) AS points,
    count(*) FILTER (km > 100) AS outliers, max(km) AS max_km
FROM (SELECT *, {great_circle_km("median_lat", "median_lng", "lat", "lng")} AS km FROM points)
GROUP BY ALL HAVING outliers > 0"""

_LOCATED_CUSTOMERS = f"""
SELECT zip_prefix, geo_lat AS lat, geo_lng AS lng, count(*) AS customers
FROM shop_customers JOIN ({ZIP_LOCATIONS}) ON zip_prefix = customer_zip_code_prefix GROUP BY ALL"""

NEAREST_SELLER_ZIP = f"""
WITH distances AS (
    SELECT c.zip_prefix, customers, seller_zip_code_prefix,
        {great_circle_km("lat", "lng", "geo_lat", "geo_lng")} AS km
    FROM ({_LOCATED_CUSTOMERS}) c
    LEFT JOIN (SELECT * FROM sellers JOIN ({ZIP_LOCATIONS}) ON zip_prefix = seller_zip_code_prefix)
        ON true
)
SELECT zip_prefix AS customer_zip_code_prefix, customers,
    min({{'km': km, 'zip': seller_zip_code_prefix}})['zip'] AS nearest_zip, min(km) AS nearest_km,
    count(*) FILTER (km <= 50) AS sellers_within_50km
FROM distances GROUP BY zip_prefix, customers"""

_KMEANS_STEPS = "".join(f""", hubs_{step + 1} AS MATERIALIZED (
    SELECT hub_no, coalesce(sum(lat * n) / sum(n), hub_lat) AS hub_lat,
        coalesce(sum(lng * n) / sum(n), hub_lng) AS hub_lng,
        CAST(coalesce(sum(n), 0) AS BIGINT) AS customers
    FROM hubs_{step} LEFT JOIN (
        SELECT hub_no, lat, lng, demand.customers AS n FROM demand, hubs_{step}
        QUALIFY row_number() OVER (
            PARTITION BY zip_prefix ORDER BY pow(lat - hub_lat, 2) + pow(lng - hub_lng, 2), hub_no
        ) = 1
    ) USING (hub_no)
    GROUP BY hub_no, hubs_{step}.hub_lat, hubs_{step}.hub_lng
)""" for step in range(10))

DELIVERY_HUB_CLUSTERS = f"""
WITH demand AS MATERIALIZED ({_LOCATED_CUSTOMERS}), hubs_0 AS MATERIALIZED (
    SELECT CAST(row_number() OVER (ORDER BY customers DESC, zip_prefix) AS INT) AS hub_no,
        lat AS hub_lat, lng AS hub_lng
    FROM demand QUALIFY hub_no <= 8
){_KMEANS_STEPS}
SELECT * FROM hubs_10"""
