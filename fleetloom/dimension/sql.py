"""Independent DuckDB SQL reference implementations of the dimension queries, run against the dataset's tables."""

from fleetloom.operators.conform import FieldType
from fleetloom.vehicles.schema import SOURCE_FIELDS
from fleetloom.vehicles.sql import (
    CONFORMED,
    DELIVERY_DATE,
    LATEST_FIRST,
    VEHICLE_KEY,
    VEHICLE_STAGING_VALIDATE,
)

OPEN_END = "TIMESTAMP '9999-12-31'"
VALID_FROM = (
    "greatest(coalesce(last_modified_date, creation_date), TIMESTAMP '2026-03-01')"
)

_FIELDS = [field for field in SOURCE_FIELDS if field.target != "last_modified_date"]
_ATTRIBUTES = [field.target for field in _FIELDS]
_AS_TEXT = "[{}]".format(
    ", ".join(
        (
            f"{field.target}::VARCHAR"
            if field.kind in (FieldType.STRING, FieldType.INT)
            else f"strftime({field.target}, '%Y-%m-%d %H:%M:%S.%f')"
        )
        for field in _FIELDS
    )
)
_IN_ORDER = (
    "(PARTITION BY vehicle_key ORDER BY valid_from, last_modified_date NULLS FIRST)"
)
_LAST_FIRST = "valid_from DESC, last_modified_date DESC"
_SAME_KEY = "d.vehicle_key IS NOT DISTINCT FROM s.vehicle_key"
_SAME_DATE = "d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date"
_LIVE_MATCH = "d.vehicle_key = s.vehicle_key AND d.is_current"
_CURRENT = f"""(
    SELECT * FROM vehicle_dimension WHERE is_current AND vehicle_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_key ORDER BY {_LAST_FIRST}) = 1
)"""

# Shared CTEs: given a "staged" CTE, compute the rows a merge changes and the resulting dimension.
MERGED = f"""
changes AS (
    SELECT 'closed' AS change_type, d.* REPLACE (s.last_modified_date AS valid_to, false AS is_current)
    FROM vehicle_dimension d JOIN staged s ON {_LIVE_MATCH} WHERE NOT ({_SAME_DATE})
    UNION ALL BY NAME
    SELECT 'overwritten' AS change_type, d.* REPLACE ({", ".join(f"s.{name} AS {name}" for name in _ATTRIBUTES)})
    FROM vehicle_dimension d JOIN staged s ON {_LIVE_MATCH} AND {_SAME_DATE}
    WHERE {" OR ".join(f"d.{name} IS DISTINCT FROM s.{name}" for name in _ATTRIBUTES)}
    UNION ALL BY NAME
    SELECT 'inserted' AS change_type, *, {VALID_FROM} AS valid_from, {OPEN_END} AS valid_to, true AS is_current
    FROM staged s WHERE NOT EXISTS (FROM vehicle_dimension d WHERE {_SAME_KEY} AND {_SAME_DATE})
),
merged AS (
    SELECT * FROM vehicle_dimension d WHERE NOT EXISTS (FROM changes s WHERE {_SAME_KEY} AND {_SAME_DATE})
    UNION ALL BY NAME SELECT * EXCLUDE (change_type) FROM changes
)"""

VEHICLE_DIMENSION_MERGE = (
    f"WITH staged AS (FROM vehicle_staging), {MERGED} SELECT * FROM merged"
)

DIMENSION_MERGE_VALIDATED = f"""
WITH staged AS (FROM vehicle_staging s WHERE NOT EXISTS (FROM ({VEHICLE_STAGING_VALIDATE}) d WHERE {_SAME_KEY})),
{MERGED} SELECT * FROM merged
"""

DIMENSION_REPLICA_SYNC = VEHICLE_DIMENSION_MERGE

DIMENSION_CHANGE_FEED = (
    f"WITH staged AS (FROM vehicle_staging), {MERGED} SELECT * FROM changes"
)

DIMENSION_MERGE_PREVIEW = f"""
SELECT s.vehicle_key, s.last_modified_date,
       count(*) FILTER ({_LIVE_MATCH} AND NOT ({_SAME_DATE})) AS rows_closed,
       count(*) FILTER ({_LIVE_MATCH} AND {_SAME_DATE}) AS rows_overwritten,
       CASE WHEN count(d.valid_from) = 0 THEN 'new_key'
            WHEN count(d.valid_from) FILTER ({_SAME_DATE}) = 0 THEN 'new_version'
            WHEN rows_overwritten > 0 THEN 'same_version'
            WHEN rows_closed > 0 THEN 'closed_without_successor'
            ELSE 'ignored' END AS outcome
FROM vehicle_staging s LEFT JOIN vehicle_dimension d ON {_SAME_KEY} GROUP BY 1, 2
"""

DIMENSION_OVERWRITE_AUDIT = f"""
SELECT * FROM (
    SELECT d.vehicle_key, d.last_modified_date,
           unnest({_ATTRIBUTES}) AS column_name, unnest(d.texts) AS old_value, unnest(s.texts) AS new_value
    FROM (SELECT *, {_AS_TEXT} AS texts FROM vehicle_dimension) d
    JOIN (SELECT *, {_AS_TEXT} AS texts FROM vehicle_staging) s ON {_LIVE_MATCH} AND {_SAME_DATE}
)
WHERE old_value IS DISTINCT FROM new_value
"""

_SAME_PLATE_AND_LEASE = " AND ".join(
    f"d.{name} IS NOT DISTINCT FROM s.{name}"
    for name in ("registration_number", "leasing_company", "leasing_contract_ref")
)
DIMENSION_MERGE_TRACKED_ATTRIBUTES = f"""
SELECT * FROM vehicle_dimension d WHERE NOT EXISTS (FROM vehicle_staging s WHERE {_LIVE_MATCH})
UNION ALL BY NAME
SELECT d.* REPLACE (TIMESTAMP '2026-11-08' AS valid_to, false AS is_current)
FROM vehicle_dimension d JOIN vehicle_staging s ON {_LIVE_MATCH} WHERE NOT ({_SAME_PLATE_AND_LEASE})
UNION ALL BY NAME
SELECT s.* REPLACE (d.ingest_timestamp AS ingest_timestamp), d.valid_from, d.valid_to, d.is_current
FROM vehicle_dimension d JOIN vehicle_staging s ON {_LIVE_MATCH} WHERE {_SAME_PLATE_AND_LEASE}
UNION ALL BY NAME
SELECT *, TIMESTAMP '2026-11-08' AS valid_from, {OPEN_END} AS valid_to, true AS is_current
FROM vehicle_staging s
WHERE vehicle_key IS NOT NULL AND NOT EXISTS (FROM vehicle_dimension d WHERE {_LIVE_MATCH} AND {_SAME_PLATE_AND_LEASE})
"""

DIMENSION_CLOSE_MISSING = """
WITH judged AS (
    SELECT *, (SELECT max(ingest_timestamp) FROM vehicle_staging) AS closing,
           coalesce(is_current, false) AND vehicle_key IS NOT NULL
           AND NOT EXISTS (FROM vehicle_staging s WHERE s.vehicle_key = d.vehicle_key) AS missing
    FROM vehicle_dimension d
),
marked AS (SELECT * EXCLUDE (missing), missing AND closing IS NOT NULL AS retired FROM judged)
SELECT * EXCLUDE (closing)
       REPLACE (if(retired, closing, valid_to) AS valid_to, is_current AND NOT retired AS is_current)
FROM marked
"""

# Shared query suffix: given a "loads" CTE, build the dimension by merging the loads in date order.
REPLAYED = f"""
opened AS (
    SELECT vehicle_key, last_modified_date, ingest_timestamp, day, {VALID_FROM} AS valid_from FROM loads
    QUALIFY row_number() OVER (PARTITION BY vehicle_key, last_modified_date ORDER BY day) = 1
),
lives AS (
    SELECT d.*, min(s.day) AS closed_on, first(s.last_modified_date ORDER BY s.day) AS closed_at
    FROM opened d LEFT JOIN loads s ON d.vehicle_key = s.vehicle_key AND s.day > d.day AND NOT ({_SAME_DATE})
    GROUP BY ALL
)
SELECT s.* EXCLUDE (day) REPLACE (d.ingest_timestamp AS ingest_timestamp), d.valid_from,
       if(closed_on IS NULL, {OPEN_END}, closed_at) AS valid_to, closed_on IS NULL AS is_current
FROM lives d JOIN loads s ON {_SAME_KEY} AND {_SAME_DATE}
WHERE s.day = d.day OR (d.vehicle_key IS NOT NULL AND (closed_on IS NULL OR s.day < closed_on))
QUALIFY row_number() OVER (PARTITION BY d.vehicle_key, d.last_modified_date ORDER BY s.day DESC) = 1
"""

DIMENSION_REPLAY = f"""
WITH loads AS (
    SELECT {CONFORMED}, {DELIVERY_DATE} AS day FROM vehicle_landing WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_key, day ORDER BY record_id DESC) = 1
),
{REPLAYED}"""

DIMENSION_CATCH_UP = f"""
WITH dated AS (
    SELECT {CONFORMED}, record_id, {DELIVERY_DATE} AS day,
           (SELECT max(d.ingest_timestamp) FROM vehicle_dimension d) AS last_load
    FROM vehicle_landing WHERE day IS NOT NULL
),
merged_to AS (
    SELECT coalesce(max(day), '-infinity') FROM dated WHERE ingest_timestamp <= last_load AND day <= last_load
),
loads AS (
    SELECT * EXCLUDE (record_id, last_load) FROM dated WHERE day > (FROM merged_to)
    QUALIFY row_number() OVER (PARTITION BY vehicle_key, day ORDER BY record_id DESC) = 1
),
late AS (
    SELECT * EXCLUDE (record_id, last_load, day), {VALID_FROM} AS valid_from FROM dated s
    WHERE day <= (FROM merged_to) AND (ingest_timestamp <= last_load) IS NOT TRUE AND vehicle_key IS NOT NULL
      AND NOT EXISTS (FROM vehicle_dimension d WHERE {_SAME_KEY} AND {_SAME_DATE})
    QUALIFY row_number() OVER (PARTITION BY vehicle_key, last_modified_date ORDER BY record_id DESC) = 1
),
spliced AS (
    FROM vehicle_dimension ANTI JOIN late USING (vehicle_key)
    UNION ALL BY NAME
    SELECT * REPLACE (lead(valid_from, 1, {OPEN_END}) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current)
    FROM (FROM vehicle_dimension SEMI JOIN late USING (vehicle_key) UNION ALL BY NAME FROM late) WINDOW w AS {_IN_ORDER}
),
versions AS (
    SELECT *, DATE '-infinity' AS day FROM spliced
    UNION ALL BY NAME
    SELECT *, {VALID_FROM} AS valid_from, {OPEN_END} AS valid_to, true AS is_current
    FROM loads s WHERE NOT EXISTS (FROM spliced d WHERE {_SAME_KEY} AND {_SAME_DATE})
    QUALIFY row_number() OVER (PARTITION BY vehicle_key, last_modified_date ORDER BY day) = 1
),
lives AS (
    SELECT d.*, min(s.day) AS closed_on, first(s.last_modified_date ORDER BY s.day) AS closed_at
    FROM versions d LEFT JOIN loads s ON {_LIVE_MATCH} AND s.day > d.day AND NOT ({_SAME_DATE})
    GROUP BY ALL
)
SELECT d.* EXCLUDE (day, closed_on, closed_at) REPLACE (
    {", ".join(f"if(s.day IS NULL, d.{name}, s.{name}) AS {name}" for name in _ATTRIBUTES)},
    if(closed_on IS NULL, d.valid_to, closed_at) AS valid_to, d.is_current AND closed_on IS NULL AS is_current
)
FROM lives d LEFT JOIN loads s ON {_LIVE_MATCH} AND s.day > d.day AND (closed_on IS NULL OR s.day < closed_on)
QUALIFY row_number() OVER (PARTITION BY d.vehicle_key, d.last_modified_date ORDER BY s.day DESC) = 1
"""

DIMENSION_LATE_VERSIONS = f"""
WITH landed AS (
    SELECT {CONFORMED} FROM vehicle_landing WHERE vehicle_key IS NOT NULL AND lastmodifieddate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_key, lastmodifieddate ORDER BY record_id DESC) = 1
),
versions AS (
    SELECT *, false AS spliced FROM vehicle_dimension
    UNION ALL BY NAME
    SELECT *, {VALID_FROM} AS valid_from, true AS spliced
    FROM landed ANTI JOIN vehicle_dimension USING (vehicle_key, last_modified_date)
),
linked AS (
    SELECT *, bool_or(spliced) OVER (PARTITION BY vehicle_key) AS gained,
           lead(valid_from) OVER {_IN_ORDER} AS next_start
    FROM versions
)
SELECT * EXCLUDE (gained, next_start) REPLACE (
    if(gained, coalesce(next_start, {OPEN_END}), valid_to) AS valid_to,
    if(gained, next_start IS NULL, is_current) AS is_current
)
FROM linked
"""

DIMENSION_TIMELINE_REPAIR = f"""
WITH linked AS (
    SELECT *, if(vehicle_key IS NULL, valid_to, lead(valid_from, 1, {OPEN_END}) OVER w) AS new_end,
           if(vehicle_key IS NULL, is_current, lead(valid_from) OVER w IS NULL) AS new_flag
    FROM vehicle_dimension WINDOW w AS {_IN_ORDER}
)
SELECT * EXCLUDE (new_end, new_flag) REPLACE (new_end AS valid_to, new_flag AS is_current),
       new_end IS DISTINCT FROM linked.valid_to OR new_flag IS DISTINCT FROM linked.is_current AS repaired
FROM linked
"""

DIMENSION_COLLAPSE_VERSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(vehicle_key IS NOT NULL AND lag(valid_to) OVER w = valid_from AND {
    " AND ".join(f"lag({name}) OVER w IS NOT DISTINCT FROM {name}" for name in _ATTRIBUTES if name != "last_odometer")
}, false) AS continues
    FROM vehicle_dimension WINDOW w AS {_IN_ORDER}
),
runs AS (SELECT *, count(*) FILTER (NOT continues) OVER {_IN_ORDER} AS run FROM marked)
SELECT * EXCLUDE (continues, run) REPLACE (min(runs.valid_from) OVER whole AS valid_from),
       count(*) OVER whole AS merged_versions
FROM runs WINDOW whole AS (PARTITION BY vehicle_key, run)
QUALIFY row_number() OVER (PARTITION BY vehicle_key, run ORDER BY runs.valid_from DESC, last_modified_date DESC) = 1
"""

DIMENSION_ROLLBACK = f"""
WITH first_removed AS (
    SELECT * FROM vehicle_dimension WHERE ingest_timestamp >= TIMESTAMP '2026-09-01'
    QUALIFY row_number() OVER (PARTITION BY vehicle_key ORDER BY ingest_timestamp, last_modified_date NULLS FIRST) = 1
),
remaining AS (
    SELECT *, EXISTS (
        FROM first_removed r
        WHERE r.vehicle_key = d.vehicle_key AND NOT d.is_current
          AND d.valid_to IS NOT DISTINCT FROM r.last_modified_date
    ) AS reopened
    FROM vehicle_dimension d WHERE ingest_timestamp IS NULL OR ingest_timestamp < TIMESTAMP '2026-09-01'
)
SELECT * REPLACE (if(reopened, {OPEN_END}, valid_to) AS valid_to, if(reopened, true, is_current) AS is_current)
FROM remaining
"""

DIMENSION_SURROGATE_KEYS = f"""
SELECT vehicle_key, last_modified_date,
       row_number() OVER (ORDER BY is_new, vehicle_key NULLS FIRST, last_modified_date NULLS FIRST) AS version_id,
       is_new
FROM (
    SELECT vehicle_key, last_modified_date, false AS is_new FROM vehicle_dimension
    UNION ALL
    SELECT vehicle_key, last_modified_date, true FROM vehicle_staging s
    WHERE NOT EXISTS (FROM vehicle_dimension d WHERE {_SAME_KEY} AND {_SAME_DATE})
)
"""

DIMENSION_INTEGRITY_AUDIT = f"""
SELECT vehicle_key, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (is_current IS NULL OR is_current <> coalesce(valid_to = {OPEN_END}, false)) AS bad_flags,
       count(*) FILTER (valid_to IS NULL) AS null_ends, count(*) FILTER (valid_to < valid_from) AS inverted,
       count(*) FILTER (valid_to < next_start) AS gap_count, count(*) FILTER (valid_to > next_start) AS overlap_count
FROM (SELECT *, lead(valid_from) OVER {_IN_ORDER} AS next_start FROM vehicle_dimension)
GROUP BY vehicle_key HAVING current_rows <> 1 OR bad_flags + null_ends + inverted + gap_count + overlap_count > 0
"""

DIMENSION_VERSION_CHANGES = f"""
WITH paired AS (
    SELECT *, {_AS_TEXT} AS new, lag({_AS_TEXT}) OVER {_IN_ORDER} AS old
    FROM vehicle_dimension WHERE vehicle_key IS NOT NULL
)
SELECT * FROM (
    SELECT vehicle_key, last_modified_date, valid_from,
           unnest({_ATTRIBUTES}) AS column_name, unnest(old) AS old_value, unnest(new) AS new_value
    FROM paired WHERE old IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
"""

DIMENSION_LANDING_RECONCILE = f"""
WITH landed AS (
    SELECT *, {VEHICLE_KEY} AS vehicle_key FROM vehicle_landing
    QUALIFY row_number() OVER (PARTITION BY vehicle_key ORDER BY {LATEST_FIRST}) = 1
),
known AS (SELECT DISTINCT vehicle_key, true AS in_dimension FROM vehicle_dimension)
SELECT vehicle_key, lastmodifieddate AS landed_modified, last_modified_date AS current_modified,
       CASE WHEN record_id IS NULL THEN 'not_in_landing'
            WHEN in_dimension IS NULL THEN 'not_in_dimension'
            WHEN is_current IS NULL THEN 'no_current_row'
            WHEN lastmodifieddate IS DISTINCT FROM last_modified_date THEN 'version_differs'
            WHEN lastodometer IS DISTINCT FROM last_odometer THEN 'odometer_differs'
            ELSE 'in_sync' END AS status
FROM landed FULL JOIN known USING (vehicle_key) LEFT JOIN {_CURRENT} USING (vehicle_key)
WHERE vehicle_key IS NOT NULL
"""

DIMENSION_CURRENT_SNAPSHOT = f"""
SELECT * EXCLUDE (valid_to, is_current)
FROM {_CURRENT} JOIN (
    SELECT vehicle_key, count(*) AS version_count, min(valid_from) AS first_valid_from FROM vehicle_dimension GROUP BY 1
) USING (vehicle_key)
"""

DIMENSION_AS_OF_LOOKUP = f"""
SELECT r.*, count(valid_from) OVER (PARTITION BY record_id) AS matching_versions,
       valid_from, last_modified_date, registration_number, power_supply, leasing_company
FROM (SELECT DISTINCT record_id, {VEHICLE_KEY} AS vehicle_key, ingest_timestamp FROM vehicle_landing) r
LEFT JOIN vehicle_dimension d
  ON d.vehicle_key = r.vehicle_key AND valid_from <= r.ingest_timestamp AND r.ingest_timestamp < valid_to
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY {_LAST_FIRST}) = 1
"""

FLEET_MONTH_END_MIX = f"""
WITH months AS (
    SELECT make_date(2026, m, 1) AS month_start, make_date(2026, m + 1, 1) AS closing FROM range(3, 11) t(m)
),
in_force AS (
    SELECT month_start, company_id, co2, coalesce(nullif(upper(trim(power_supply, ' ')), ''), 'UNKNOWN') AS supply
    FROM vehicle_dimension JOIN months ON valid_from < closing AND valid_to >= closing WHERE vehicle_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_key, month_start ORDER BY {_LAST_FIRST}) = 1
)
SELECT month_start, supply AS power_supply, count(*) AS vehicles, count(DISTINCT company_id) AS companies,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS fleet_share, avg(co2) FILTER (co2 >= 0) AS mean_co2
FROM in_force GROUP BY month_start, supply
"""

FLEET_ELECTRIFICATION = f"""
WITH fleet AS (
    SELECT company_id, nullif(upper(trim(vehicle_type, ' ')), '') AS vehicle_type, battery_capacity, max_power_ac,
           upper(trim(power_supply, ' ')) IN ('ELECTRIC', 'PLUGIN_HYBRID') AS plugs_in
    FROM {_CURRENT}
)
SELECT CASE grouping(company_id, vehicle_type) WHEN 0 THEN 'type' WHEN 1 THEN 'company' ELSE 'total' END AS grain,
       company_id, vehicle_type, count(*) AS vehicles, count(*) FILTER (plugs_in) AS plug_in_vehicles,
       plug_in_vehicles / vehicles AS plug_in_share,
       coalesce(sum(battery_capacity) FILTER (plugs_in AND battery_capacity > 0), 0)::BIGINT AS battery_kwh,
       coalesce(sum(max_power_ac) FILTER (plugs_in AND max_power_ac > 0), 0)::BIGINT AS ac_power_kw
FROM fleet GROUP BY ROLLUP (company_id, vehicle_type) HAVING count(*) > 0
"""

VEHICLE_TRANSFERS = """
WITH holdings AS (
    SELECT upper(regexp_replace(chassis_number, '[^A-Za-z0-9]', '', 'g')) AS chassis,
           company_id AS to_company, vehicle_key AS to_key, min(valid_from) AS transferred_at
    FROM vehicle_dimension
    WHERE regexp_matches(chassis_number, '[0-9]') AND company_id IS NOT NULL AND vehicle_key IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT *, lag(to_company) OVER w AS from_company, lag(to_key) OVER w AS from_key, row_number() OVER w AS place
    FROM holdings WINDOW w AS (PARTITION BY chassis ORDER BY transferred_at, to_key, to_company)
)
SELECT chassis, (row_number() OVER (PARTITION BY chassis ORDER BY place))::INT AS transfer_number,
       from_company, from_key, to_company, to_key, transferred_at
FROM moves WHERE from_company <> to_company
"""

VEHICLE_IDENTITY_GROUPS = """
WITH RECURSIVE marks AS (
    SELECT DISTINCT vehicle_key, kind, upper(regexp_replace(mark, '[^A-Za-z0-9]', '', 'g')) AS mark
    FROM (SELECT vehicle_key, chassis_number, registration_number FROM vehicle_dimension)
    UNPIVOT (mark FOR kind IN (chassis_number, registration_number))
    WHERE vehicle_key IS NOT NULL AND regexp_matches(mark, '[0-9]')
),
links AS (SELECT DISTINCT a.vehicle_key AS here, b.vehicle_key AS there FROM marks a JOIN marks b USING (kind, mark)),
reach AS (
    SELECT vehicle_key, vehicle_key AS other FROM vehicle_dimension WHERE vehicle_key IS NOT NULL
    UNION
    SELECT vehicle_key, there FROM reach JOIN links ON here = other
)
SELECT vehicle_key, min(other) AS group_key, count(*) AS group_size FROM reach GROUP BY vehicle_key
"""
