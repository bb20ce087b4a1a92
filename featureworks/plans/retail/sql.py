"""The retail queries stated directly in DuckDB SQL, with no regard for speed. The tests compare the two."""

from featureworks.plans.retail.model import CATEGORICAL_COLUMNS

_ORDERS_CTES = r"""
octets AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(ip_address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
                            THEN string_split(ip_address, '.')::BIGINT[] END AS o
    FROM retail_orders
),
numbered AS (
    SELECT * EXCLUDE (o), CASE WHEN list_max(o) <= 255 THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END ip_int
    FROM octets
)
"""

LOCATED_ORDERS = f"""
WITH {_ORDERS_CTES},
positions AS (
    SELECT trnx_id, lat AS ip_order_loc_lat, lng AS ip_order_loc_lng
    FROM numbered JOIN ip_location ON ip_int BETWEEN start_ip_int AND end_ip_int
    QUALIFY row_number() OVER (
        PARTITION BY trnx_id ORDER BY end_ip_int - start_ip_int, start_ip_int, lat NULLS LAST, lng NULLS LAST
    ) = 1
),
masks AS (
    SELECT trnx_id, proxy OR tor OR vpn AS is_masked
    FROM numbered JOIN ip_privacy ON ip_int BETWEEN start_ip_int AND end_ip_int
    QUALIFY row_number() OVER (PARTITION BY trnx_id ORDER BY end_ip_int - start_ip_int, is_masked DESC NULLS LAST) = 1
),
zips AS (SELECT postal AS shipping_zipcode, avg(lat) shipping_lat, avg(lng) shipping_lng FROM ip_location GROUP BY 1),
prices AS (SELECT trnx_id, avg(price) AS avg_price_per_item FROM order_details GROUP BY 1)
SELECT * FROM numbered LEFT JOIN masks USING (trnx_id) LEFT JOIN positions USING (trnx_id)
LEFT JOIN zips USING (shipping_zipcode) LEFT JOIN prices USING (trnx_id)
"""

ORDER_ITEM_PRICES = """
SELECT trnx_id, avg(price) AS avg_price_per_item FROM order_details
WHERE trnx_id IN (SELECT trnx_id FROM retail_orders) GROUP BY 1
"""

ZIP_CODE_CENTROIDS = """
SELECT postal AS shipping_zipcode, avg(lat) AS shipping_lat, avg(lng) AS shipping_lng
FROM ip_location WHERE postal IS NOT NULL GROUP BY 1
"""


def _great_circle_enrichment_sql(located: str) -> str:
    """The distance comes from the chord between two unit vectors, not from the haversine that the job uses."""
    return f"""
    WITH angles AS (
        SELECT *, radians(ip_order_loc_lat) AS lat1, radians(shipping_lat) AS lat2,
               radians(shipping_lng - ip_order_loc_lng) AS apart
        FROM ({located})
    )
    SELECT * EXCLUDE (ip_int, lat1, lat2, apart, avg_price_per_item),
           'POINT(' || ip_order_loc_lng || ' ' || ip_order_loc_lat || ')' AS ip_point,
           'POINT(' || shipping_lng || ' ' || shipping_lat || ')' AS shipping_point,
           2 * 6371008.8 * asin(sqrt(
               (cos(lat2) * cos(apart) - cos(lat1)) ** 2 + (cos(lat2) * sin(apart)) ** 2 + (sin(lat2) - sin(lat1)) ** 2
           ) / 2) AS ip_to_shipping_distance,
           ip_to_shipping_distance / 1609 AS distance_in_miles,
           avg_price_per_item
    FROM angles
    """


RETAIL_ORDERS_ENRICH = _great_circle_enrichment_sql(LOCATED_ORDERS)

_ECCENTRICITY = "sqrt((2 - 1 / 298.257222101) / 298.257222101)"


def _authalic_q_sql(degrees: str) -> str:
    s = f"sin(radians({degrees}))"
    return f"((1 - {_ECCENTRICITY} ** 2) * ({s} / (1 - ({_ECCENTRICITY} * {s}) ** 2) - ln((1 - {_ECCENTRICITY} * {s}) / (1 + {_ECCENTRICITY} * {s})) / (2 * {_ECCENTRICITY})))"


def _m_squared_sql(degrees: str) -> str:
    return f"(cos(radians({degrees})) ** 2 / (1 - ({_ECCENTRICITY} * sin(radians({degrees}))) ** 2))"


RETAIL_ORDERS_ENRICH_PROJECTED = f"""
WITH polar AS (
    SELECT *, ({_m_squared_sql("34")} - {_m_squared_sql("40.5")}) / ({_authalic_q_sql("40.5")} - {_authalic_q_sql("34")}) AS n,
           {_m_squared_sql("34")} + n * {_authalic_q_sql("34")} AS c,
           6378137 * sqrt(c - n * {_authalic_q_sql("ip_order_loc_lat")}) / n AS r1,
           6378137 * sqrt(c - n * {_authalic_q_sql("shipping_lat")}) / n AS r2,
           n * radians(ip_order_loc_lng + CASE WHEN ip_order_loc_lng > 60 THEN -240 ELSE 120 END) AS a1,
           n * radians(shipping_lng + CASE WHEN shipping_lng > 60 THEN -240 ELSE 120 END) AS a2
    FROM ({LOCATED_ORDERS})
)
SELECT * EXCLUDE (ip_int, n, c, r1, r2, a1, a2, avg_price_per_item),
       sqrt((r1 * sin(a1) - r2 * sin(a2)) ** 2 + (r1 * cos(a1) - r2 * cos(a2)) ** 2) AS ip_to_shipping_distance,
       avg_price_per_item
FROM polar
"""

ORDER_IP_RANGE_MATCHES = f"""
WITH {_ORDERS_CTES}
SELECT trnx_id, ip_int, start_ip_int, end_ip_int, lat, lng, postal
FROM numbered JOIN ip_location ON ip_int BETWEEN start_ip_int AND end_ip_int
"""

ORDER_BLOCK_CENTROID = """
SELECT trnx_id, count(*) AS location_count, avg(lat) AS shipping_lat, avg(lng) AS shipping_lng
FROM (SELECT DISTINCT * FROM retail_orders) o
JOIN ip_location l ON l.join_key = o.join_key AND l.postal = o.shipping_zipcode
GROUP BY trnx_id
"""

RETAIL_ORDERS_ENRICH_LEGACY = _great_circle_enrichment_sql(f"""
SELECT o.* REPLACE (
    CASE WHEN b.trnx_id IS NOT NULL THEN ip_order_loc_lat END AS ip_order_loc_lat,
    CASE WHEN b.trnx_id IS NOT NULL THEN ip_order_loc_lng END AS ip_order_loc_lng,
    b.shipping_lat AS shipping_lat,
    b.shipping_lng AS shipping_lng
)
FROM ({LOCATED_ORDERS}) o
LEFT JOIN (FROM ({ORDER_BLOCK_CENTROID}) SEMI JOIN ({ORDER_IP_RANGE_MATCHES}) USING (trnx_id)) b USING (trnx_id)
""")

MASKED_FRAUD_OVERLAP = f"""
SELECT count(*) AS order_count, count(*) FILTER (isfraud) AS fraud_total, count(*) FILTER (is_masked) AS masked_total,
       count(*) FILTER (isfraud AND is_masked) AS fraud_and_masked,
       fraud_total - fraud_and_masked AS fraud_only, masked_total - fraud_and_masked AS masked_only
FROM ({LOCATED_ORDERS})
"""

FRAUD_BY_DISTANCE = f"""
SELECT (floor(distance_in_miles / 100) * 100)::INT AS band_start, count(*) AS order_count,
       count(isfraud) AS labelled_count, count(*) FILTER (isfraud) AS fraud_count, avg(isfraud::INT) AS fraud_rate
FROM ({RETAIL_ORDERS_ENRICH}) GROUP BY 1
"""

_ENCODING_CTES = f"""
cells AS (
    SELECT trnx_id, isfraud, total_trnx_amount,
           unnest([{", ".join(CATEGORICAL_COLUMNS)}]) AS category, unnest(range({len(CATEGORICAL_COLUMNS)})) AS place
    FROM (SELECT DISTINCT * FROM retail_orders)
),
vocabulary AS (
    SELECT *, (row_number() OVER (PARTITION BY place ORDER BY category NULLS LAST) - 1)::INT AS code,
           (row_number() OVER (ORDER BY place, category NULLS LAST) - 1)::INT AS position
    FROM (SELECT DISTINCT place, category FROM cells WHERE isfraud IS NOT NULL)
),
coded AS (
    SELECT c.*, code, position
    FROM cells c LEFT JOIN vocabulary v ON v.place = c.place AND v.category IS NOT DISTINCT FROM c.category
)
"""

_CODE_COLUMNS = (
    f"coalesce(max(code) FILTER (place = {i}), -1) AS {name}_code"
    for i, name in enumerate(CATEGORICAL_COLUMNS)
)

ORDER_ORDINAL_ENCODE = f"WITH {_ENCODING_CTES} SELECT trnx_id, {', '.join(_CODE_COLUMNS)} FROM coded GROUP BY trnx_id"

ORDER_ONE_HOT_ENCODE = f"""
WITH {_ENCODING_CTES}
SELECT trnx_id, (SELECT count(*) FROM vocabulary)::INT AS vector_size,
       coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS hot_positions, total_trnx_amount
FROM coded GROUP BY trnx_id, total_trnx_amount
"""
