"""Independent DuckDB SQL reference implementations of the end-to-end queries, over the dataset's tables."""

from fleetloom.dimension.sql import MERGED, REPLAYED
from fleetloom.stations.sql import DROP_RECORDS
from fleetloom.vehicles.sql import (
    ALL_DELIVERIES,
    CONFORMED,
    LATEST_FIRST,
    VEHICLE_STAGE_LOAD,
)

_STATION_FEED = f"""{DROP_RECORDS},
landed AS (
    SELECT vendor_station_id, erp_station_number, ingest_timestamp FROM station_landing
    UNION ALL SELECT DISTINCT vendor_station_id, erp_station_number, TIMESTAMP '2026-11-30' FROM records
),
published AS (FROM landed UNION ALL BY NAME FROM station_published WHERE NOT EXISTS (FROM landed))"""

_VEHICLE_FEED = f"staged AS ({VEHICLE_STAGE_LOAD}), {MERGED}"

STATION_DROP_TO_PUBLISHED = f"WITH {_STATION_FEED} SELECT * FROM published"

VEHICLE_LANDING_TO_DIMENSION = f"WITH {_VEHICLE_FEED} SELECT * FROM merged"

VEHICLE_FEED_INCREMENTAL = f"""
WITH loads AS (
    SELECT {CONFORMED},
           source_rank + if(ingest_timestamp < if(source_rank = 1, DATE '2026-02-01', DATE '2026-06-01'), 0, 1) AS day
    FROM {ALL_DELIVERIES}
    QUALIFY row_number() OVER (PARTITION BY vehicle_key, day ORDER BY {LATEST_FIRST}, source_rank DESC) = 1
),
{REPLAYED}"""

NIGHTLY_LOAD = f"""
WITH {_STATION_FEED}, loaded AS ({VEHICLE_STAGE_LOAD}),
staged AS (FROM loaded UNION ALL BY NAME FROM vehicle_staging WHERE NOT EXISTS (FROM loaded)), {MERGED}
SELECT job, if(rows_read = 0, 'skipped', 'done') AS status, rows_read, target_rows
FROM (VALUES
    ('station_ingest', (SELECT count(*) FROM records), (SELECT count(*) FROM landed)),
    ('station_landing_register', (SELECT count(*) FROM landed), (SELECT count(*) FROM landed)),
    ('station_publish', (SELECT count(*) FROM landed), (SELECT count(*) FROM published)),
    ('vehicle_stage_load', (SELECT count(*) FROM {ALL_DELIVERIES}), (SELECT count(*) FROM staged)),
    ('vehicle_dimension_merge', (SELECT count(*) FROM staged), (SELECT count(*) FROM merged))
) log(job, rows_read, target_rows)
"""
