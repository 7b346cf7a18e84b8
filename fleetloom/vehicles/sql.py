"""Independent DuckDB SQL reference implementations of the vehicle queries, run against the dataset's tables."""

from fleetloom.operators.conform import FieldType
from fleetloom.vehicles.schema import (
    DATE_FIELDS,
    MEASURE_FIELDS,
    SOURCE_COLUMNS,
    SOURCE_FIELDS,
)

# Shared SQL fragments: vehicle key, delivery date, latest-first sort order, and the union of both landing tables.
VEHICLE_KEY = "nullif(concat_ws('-', companyid, code), '')"
DELIVERY_DATE = """CASE WHEN ingest_year BETWEEN 1 AND 9999
    THEN try_cast(printf('%04d-%02d-%02d', ingest_year, ingest_month, ingest_day) AS DATE) END"""
LATEST_FIRST = "ingest_year DESC, ingest_month DESC, ingest_day DESC, record_id DESC"
ALL_DELIVERIES = """(
    SELECT *, 2 AS source_rank FROM vehicle_landing
    UNION ALL BY NAME SELECT *, 1 AS source_rank FROM vehicle_landing_early
)"""

# Cast templates per field type, for typed and untyped (string) input; @ is the placeholder for the source column.
_IN_RANGE = "BETWEEN -62135596800000 AND 253402300799999"
_TYPED = {
    FieldType.STRING: "nullif(@, '')",
    FieldType.INT: "@",
    FieldType.TIMESTAMP: "@",
    FieldType.EPOCH_MILLIS: f"CASE WHEN @ {_IN_RANGE} THEN epoch_ms(@) END",
}
_TRIMMED = r"regexp_replace(@, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"
_UNTYPED = {
    FieldType.STRING: "nullif(@, '')",
    FieldType.INT: rf"""CASE WHEN regexp_full_match({_TRIMMED}, '[+-]?\d+(\.\d*)?')
        THEN try_cast(split_part({_TRIMMED}, '.', 1) AS INT) END""",
    FieldType.TIMESTAMP: rf"""CASE
        WHEN {_TRIMMED} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({_TRIMMED}, '\d{{4}}') THEN try_cast({_TRIMMED} || '-01-01' AS TIMESTAMP)
        WHEN regexp_full_match({_TRIMMED}, '\d{{4}}-\d\d?') THEN try_cast({_TRIMMED} || '-01' AS TIMESTAMP)
        WHEN regexp_full_match({_TRIMMED}, '\d{{4}}-\d\d?-\d\d?([T ][\d:.]+)?') THEN try_cast({_TRIMMED} AS TIMESTAMP)
        WHEN regexp_full_match({_TRIMMED}, '\d{{4}}-\d\d?-\d\d?[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(try_cast({_TRIMMED} AS TIMESTAMPTZ))) END""",
    FieldType.EPOCH_MILLIS: rf"""CASE
        WHEN regexp_full_match({_TRIMMED}, '[\d.eE+-]+') AND try_cast({_TRIMMED} AS DOUBLE) {_IN_RANGE}
        THEN make_timestamp(({_TRIMMED}::DECIMAL(21, 3) * 1000)::BIGINT) END""",
}

# Select lists that map typed and untyped landing records to the staging columns; the untyped one adds the date parts.
CONFORMED = ", ".join(
    [f"{VEHICLE_KEY} AS vehicle_key"]
    + [
        f"{_TYPED[field.kind].replace('@', field.source)} AS {field.target}"
        for field in SOURCE_FIELDS
    ]
    + ["ingest_timestamp"]
)
_CONFORMED_TEXT = ", ".join(
    [f"{VEHICLE_KEY} AS vehicle_key"]
    + [
        f"{_UNTYPED[field.kind].replace('@', field.source)} AS {field.target}"
        for field in SOURCE_FIELDS
    ]
    + ["ingest_timestamp"]
    + [
        f"{_UNTYPED[field.kind].replace('@', field.source)} AS {field.target}"
        for field in DATE_FIELDS
    ]
)

_DATED = f"""dated AS (
    SELECT *, {VEHICLE_KEY} AS vehicle_key, {DELIVERY_DATE} AS delivery_date
    FROM vehicle_landing WHERE delivery_date IS NOT NULL
)"""
_LAST_OF_DELIVERY = "QUALIFY row_number() OVER (PARTITION BY vehicle_key, delivery_date ORDER BY record_id DESC) = 1"
_NAMES = sorted(SOURCE_COLUMNS)
_VALUES = "[" + ", ".join(f"nullif({name}::VARCHAR, '')" for name in _NAMES) + "]"

VEHICLE_STAGE_LOAD = f"""
SELECT {CONFORMED} FROM {ALL_DELIVERIES}
QUALIFY row_number() OVER (PARTITION BY vehicle_key ORDER BY {LATEST_FIRST}, source_rank DESC) = 1
"""

VEHICLE_STAGE_INCREMENTAL = f"""
WITH runs AS (SELECT *, if(ingest_timestamp < TIMESTAMP '2026-10-01', 1, 2) AS run FROM vehicle_landing)
SELECT {CONFORMED} FROM runs WHERE run = (SELECT max(run) FROM runs)
QUALIFY row_number() OVER (PARTITION BY vehicle_key ORDER BY {LATEST_FIRST}) = 1
"""

VEHICLE_TEXT_CONFORM = f"""
SELECT record_id, {_CONFORMED_TEXT} FROM (SELECT *, NULL::VARCHAR AS co2 FROM vehicle_landing_text)
"""

VEHICLE_STAGE_WITH_UPLOADS = f"""
SELECT * EXCLUDE (record_id, ingest_year, ingest_month, ingest_day, source_rank) REPLACE (
    first(co2) OVER (PARTITION BY vehicle_key ORDER BY source_rank = 0, {LATEST_FIRST}, source_rank DESC) AS co2
)
FROM (
    SELECT {CONFORMED}, record_id, ingest_year, ingest_month, ingest_day, source_rank FROM {ALL_DELIVERIES}
    UNION ALL BY NAME SELECT *, 0 AS source_rank FROM ({VEHICLE_TEXT_CONFORM})
)
QUALIFY row_number() OVER (PARTITION BY vehicle_key ORDER BY {LATEST_FIRST}, source_rank DESC) = 1
"""

VEHICLE_TEXT_CAST_REJECTS = " UNION ".join(
    rf"""
    SELECT record_id, '{field.source}' AS column_name, '{field.kind}' AS expected_type, {field.source} AS raw_value,
           CASE WHEN ({_UNTYPED[field.kind]}) IS NULL THEN 'unreadable'
                WHEN expected_type = 'int' AND regexp_matches(@, '\.\d*[1-9]') THEN 'truncated' END AS problem
    FROM vehicle_landing_text WHERE {_TRIMMED} <> '' AND problem IS NOT NULL
    """.replace("@", field.source)
    for field in (*SOURCE_FIELDS, *DATE_FIELDS)
    if field.kind is not FieldType.STRING and field.source != "co2"
)

VEHICLE_LANDING_SCHEMA_MERGE = f"SELECT * EXCLUDE (source_rank) FROM {ALL_DELIVERIES}"

VEHICLE_LANDING_RETENTION = f"""
WITH judged AS (
    SELECT *, coalesce(({DELIVERY_DATE}) < DATE '2026-08-01', false)
              AND rank() OVER (PARTITION BY {VEHICLE_KEY} ORDER BY {LATEST_FIRST}) > 1 AS purged
    FROM vehicle_landing
)
SELECT ingest_year, ingest_month, ingest_day, count(*) AS rows_before,
       count(*) FILTER (purged) AS rows_purged, count(*) FILTER (NOT purged) AS rows_after
FROM judged GROUP BY ALL
"""

_TEXTS = ", ".join(
    [
        "vehicle_key",
        *(field.target for field in SOURCE_FIELDS if field.kind is FieldType.STRING),
    ]
)
VEHICLE_STAGING_VALIDATE = f"""
SELECT vehicle_key, rule_name
FROM (
    SELECT vehicle_key,
           coalesce(trim(company_id, ' '), '') = '' OR coalesce(trim(code, ' '), '') = '' AS missing_key_part,
           creation_date IS NULL AND last_modified_date IS NULL AS no_dates,
           last_modified_date < creation_date AS modified_before_created,
           {" OR ".join(f"{field.target} < 0" for field in MEASURE_FIELDS)} AS negative_measure,
           last_odometer < initial_odometer AS odometer_below_initial,
           list_max([strlen(t) FOR t IN [{_TEXTS}]]) > 256 AS text_too_long
    FROM vehicle_staging
) UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (vehicle_key))))
WHERE broken
"""

VEHICLE_KEY_COLLISIONS = f"""
SELECT {VEHICLE_KEY} AS vehicle_key, count(DISTINCT [companyid, code]) AS source_pairs,
       count(DISTINCT upper(regexp_replace(chassisnumber, '[^A-Za-z0-9]', '', 'g')))
           FILTER (regexp_matches(chassisnumber, '[0-9]')) AS chassis_numbers,
       count(DISTINCT record_id) AS record_count
FROM vehicle_landing GROUP BY 1 HAVING source_pairs > 1 OR chassis_numbers > 1
"""

VEHICLE_LATEST_TIES = f"""
WITH tied AS (
    SELECT *, {VEHICLE_KEY} AS vehicle_key FROM vehicle_landing
    QUALIFY rank() OVER (PARTITION BY vehicle_key ORDER BY ingest_year DESC, ingest_month DESC, ingest_day DESC) = 1
)
SELECT vehicle_key, ingest_year, ingest_month, ingest_day, count(DISTINCT record_id) AS tied_records,
       count(DISTINCT {_VALUES}) AS variants, count(DISTINCT [lastmodifieddate]) AS modified_dates
FROM tied GROUP BY ALL HAVING variants > 1
"""

# DuckDB's levenshtein() counts bytes, so first map each character to a single byte (at most 127 distinct characters).
VEHICLE_BRAND_SPELLINGS = """
WITH counted AS (
    SELECT lower(trim(companybrand, ' ')) AS spelling, count(DISTINCT record_id) AS record_count
    FROM vehicle_landing WHERE spelling <> '' GROUP BY 1
),
alphabet AS (SELECT list(DISTINCT letter) AS letters FROM (SELECT unnest(split(spelling, '')) AS letter FROM counted)),
coded AS (
    SELECT spelling, record_count,
           array_to_string([chr(list_position(letters, c)) FOR c IN split(spelling, '')], '') AS bytes
    FROM counted, alphabet
)
SELECT a.spelling, a.record_count, b.spelling AS standard_spelling, levenshtein(a.bytes, b.bytes)::INT AS edit_distance
FROM coded a JOIN coded b ON levenshtein(a.bytes, b.bytes) <= 2
QUALIFY row_number() OVER (PARTITION BY a.spelling ORDER BY b.record_count DESC, b.spelling) = 1
"""

VEHICLE_DELIVERY_CHANGES = f"""
WITH {_DATED},
steps AS (
    SELECT delivery_date, lag(delivery_date) OVER (ORDER BY delivery_date) AS date_before
    FROM (SELECT DISTINCT delivery_date FROM dated) QUALIFY date_before IS NOT NULL
),
counted AS (
    SELECT vehicle_key, delivery_date, {_VALUES} AS cells FROM dated WHERE vehicle_key IS NOT NULL {_LAST_OF_DELIVERY}
),
later AS (SELECT vehicle_key, delivery_date, cells AS new FROM counted JOIN steps USING (delivery_date)),
earlier AS (
    SELECT vehicle_key, steps.delivery_date, cells AS old FROM counted JOIN steps ON counted.delivery_date = date_before
)
SELECT vehicle_key, delivery_date,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed'
            THEN array_to_string([n FOR n, i IN {_NAMES} IF old[i] IS DISTINCT FROM new[i]], ',') END AS changed_columns
FROM later FULL JOIN earlier USING (vehicle_key, delivery_date) WHERE old IS DISTINCT FROM new
"""

VEHICLE_DELIVERY_SHORTFALLS = f"""
WITH {_DATED},
sizes AS (
    SELECT companyid AS company_id, delivery_date, count(DISTINCT nullif(code, '')) AS n
    FROM dated WHERE companyid <> '' GROUP BY ALL
),
expected AS (
    SELECT company_id, delivery_date
    FROM (SELECT company_id, min(delivery_date) AS first_date FROM sizes GROUP BY 1)
    JOIN (SELECT DISTINCT delivery_date FROM dated) ON delivery_date >= first_date
)
SELECT company_id, delivery_date, coalesce(n, 0) AS vehicles,
       avg(coalesce(n, 0)) OVER (
           PARTITION BY company_id ORDER BY delivery_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
       ) AS baseline
FROM expected LEFT JOIN sizes USING (company_id, delivery_date) QUALIFY vehicles * 2 < baseline
"""

VEHICLE_COLUMN_FILL_DRIFT = f"""
WITH cells AS (
    SELECT {DELIVERY_DATE} AS delivery_date, unnest({_NAMES}) AS column_name, unnest({_VALUES}) AS cell
    FROM {ALL_DELIVERIES}
),
counted AS (
    SELECT delivery_date, column_name, count(*) AS row_count, count(cell) AS filled_rows
    FROM cells WHERE delivery_date IS NOT NULL GROUP BY ALL
)
SELECT *, filled_rows / row_count AS fill_rate, lag(filled_rows / row_count) OVER w AS previous_rate,
       coalesce(5 * abs(filled_rows * lag(row_count) OVER w - lag(filled_rows) OVER w * row_count)
                > row_count * lag(row_count) OVER w, false) AS drifted
FROM counted WINDOW w AS (PARTITION BY column_name ORDER BY delivery_date)
"""

VEHICLE_MODIFIED_REGRESSIONS = f"""
WITH {_DATED},
counted AS (
    SELECT vehicle_key, delivery_date, lastmodifieddate AS modified
    FROM dated WHERE vehicle_key IS NOT NULL {_LAST_OF_DELIVERY}
)
SELECT a.vehicle_key, a.delivery_date, a.modified AS last_modified_date, max(b.modified) AS highest_before,
       CASE WHEN a.modified IS NULL THEN 'unset' WHEN bool_or(a.modified = b.modified) THEN 'reverted'
            ELSE 'backdated' END AS kind
FROM counted a JOIN counted b ON a.vehicle_key = b.vehicle_key AND b.delivery_date < a.delivery_date
GROUP BY 1, 2, 3 HAVING highest_before IS NOT NULL AND (a.modified IS NULL OR a.modified < highest_before)
"""

ODOMETER_STEPS = f"""{_DATED},
readings AS (
    SELECT vehicle_key, delivery_date, lastodometer::BIGINT AS km
    FROM dated WHERE vehicle_key IS NOT NULL AND lastodometer IS NOT NULL {_LAST_OF_DELIVERY}
),
steps AS (
    SELECT *, km - lag(km) OVER w AS rise, lag(delivery_date) OVER w AS since,
           rise BETWEEN 0 AND 1000 * (delivery_date - lag(delivery_date) OVER w) AS accepted
    FROM readings WINDOW w AS (PARTITION BY vehicle_key ORDER BY delivery_date)
)"""

VEHICLE_MONTHLY_DISTANCE = f"""
WITH {ODOMETER_STEPS}
SELECT vehicle_key, date_trunc('month', delivery_date)::DATE AS month_start,
       coalesce(sum(rise) FILTER (accepted), 0)::BIGINT AS distance_km,
       count(*) FILTER (accepted) AS accepted_steps, count(*) FILTER (NOT accepted) AS rejected_steps
FROM steps WHERE rise IS NOT NULL GROUP BY ALL
"""
