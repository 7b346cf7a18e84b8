"""DuckDB reference queries that compute the expected output of each streaming job from the full dataset tables."""

from fleetloom.dimension.sql import OPEN_END, VALID_FROM
from fleetloom.sales.sql import NUMBER_OF_SALE, QUANTITIES, TIDY_SALES
from fleetloom.stations.sql import DROP_RECORDS
from fleetloom.vehicles.sql import CONFORMED, DELIVERY_DATE, LATEST_FIRST, VEHICLE_KEY

STREAM_STATION_MAPPING = f"""
WITH {DROP_RECORDS}
SELECT vendor_station_id, erp_station_number, ingest_year, ingest_month, ingest_day,
       min(arrived_at) OVER pair AS first_arrival, max(arrived_at) OVER pair AS last_arrival,
       count(*) OVER pair AS record_count
FROM records WINDOW pair AS (PARTITION BY vendor_station_id, erp_station_number)
QUALIFY row_number() OVER (pair ORDER BY ingest_year DESC, ingest_month DESC, ingest_day DESC) = 1
"""

STREAM_VEHICLE_STAGING = f"""
SELECT {CONFORMED} FROM vehicle_landing
QUALIFY row_number() OVER (PARTITION BY vehicle_key ORDER BY {LATEST_FIRST}) = 1
"""

STREAM_DIMENSION_HISTORY = f"""
WITH versions AS (
    SELECT {CONFORMED}, {VALID_FROM} AS valid_from FROM vehicle_landing WHERE vehicle_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_key, lastmodifieddate ORDER BY record_id DESC) = 1
)
SELECT *, lead(valid_from, 1, {OPEN_END}) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY vehicle_key ORDER BY last_modified_date NULLS FIRST)
"""

STREAM_UNLOADED_VERSIONS = f"""
WITH known AS (
    SELECT vehicle_key, list(coalesce(last_modified_date, '-infinity')) AS dates FROM vehicle_dimension GROUP BY 1
)
SELECT record_id, {VEHICLE_KEY} AS vehicle_key, lastmodifieddate AS last_modified_date,
       CASE WHEN dates IS NULL THEN 'unknown_key' WHEN lastmodifieddate > list_max(dates) THEN 'newer'
            ELSE 'missed' END AS reason
FROM vehicle_landing LEFT JOIN known ON known.vehicle_key IS NOT DISTINCT FROM {VEHICLE_KEY}
WHERE dates IS NULL OR NOT list_contains(dates, coalesce(lastmodifieddate, '-infinity'))
"""

STREAM_LANDING_MONITOR = f"""
SELECT date_trunc('hour', ingest_timestamp) AS window_start, count(*) AS row_count,
       count(*) FILTER (coalesce(companyid, '') = '' OR coalesce(code, '') = '') AS keyless_rows,
       count(*) FILTER (delay IS NULL) AS undated_rows, count(*) FILTER (delay > 0) AS late_rows,
       greatest(max(delay), 0)::INT AS max_delay_days
FROM (SELECT *, ingest_timestamp::DATE - ({DELIVERY_DATE}) AS delay FROM vehicle_landing)
WHERE ingest_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_DELIVERY_SESSIONS = """
WITH instants AS (
    SELECT companyid AS company_id, ingest_timestamp AS landed, count(*) AS n
    FROM vehicle_landing WHERE companyid <> '' AND ingest_timestamp IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, landed > lag(landed) OVER (PARTITION BY company_id ORDER BY landed) + INTERVAL 30 MINUTE AS starts
    FROM instants
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY company_id ORDER BY landed) AS burst FROM marked)
SELECT company_id, min(landed) AS first_landed, max(landed) AS last_landed, sum(n)::BIGINT AS row_count
FROM numbered GROUP BY company_id, burst
"""

STREAM_STATION_TURNOVER = f"""
WITH {TIDY_SALES}
SELECT date_trunc('month', sold_at)::DATE AS month_start, erp_station_number, count(*) AS sale_count,
       coalesce(sum(amount_cents), 0)::BIGINT AS turnover_cents, {QUANTITIES}
FROM sales LEFT JOIN {NUMBER_OF_SALE.replace("@", "station_landing")} USING (sale_id) GROUP BY 1, 2
"""
