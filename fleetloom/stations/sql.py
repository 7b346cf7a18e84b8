"""What the station queries return, stated independently in DuckDB SQL over the data set's tables.

Where any record may win a tie, the SQL picks the one that the jobs pick.
"""

# Shared steps: the filled lines of each drop file, its header, and its records by column name.
DROP_RECORDS = r"""
lines AS (
    SELECT file_path, arrived_at, line_number, raw_line,
           [CASE WHEN f LIKE '"%";' THEN replace(f[2:-3], '""', '"') ELSE f[1:-2] END
            FOR f IN regexp_extract_all(raw_line || ';', '("(?:[^"]|"")*"|[^;]*);')] AS fields
    FROM (
        SELECT file_path, arrived_at, unnest(parts) AS raw_line, generate_subscripts(parts, 1) AS line_number
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS parts
            FROM station_drop_files
        )
    )
    WHERE trim(raw_line, ' ') <> ''
),
headers AS (
    SELECT file_path, arrived_at, line_number AS header_number, raw_line AS header, [lower(f) FOR f IN fields] AS names
    FROM lines QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_number) = 1
),
paths AS (
    SELECT file_path,
           nullif(regexp_extract(file_path, 'year=(\d{4})', 1), '') AS ingest_year,
           lpad(regexp_extract(file_path, 'month=(\d{1,2})', 1), 2, '0') AS ingest_month,
           lpad(regexp_extract(file_path, 'day=(\d{1,2})', 1), 2, '0') AS ingest_day
    FROM station_drop_files
),
records AS (
    SELECT *,
           nullif(fields[list_position(names, 'vendor_station_id')], '') AS vendor_station_id,
           nullif(fields[list_position(names, 'erp_station_number')], '') AS erp_station_number,
           nullif(fields[list_position(names, 'station_name')], '') AS station_name,
           nullif(fields[list_position(names, 'sales_area')], '') AS sales_area,
           nullif(fields[list_position(names, 'remark')], '') AS remark
    FROM lines JOIN headers USING (file_path, arrived_at) JOIN paths USING (file_path)
    WHERE line_number > header_number
)"""

REAL_DATE = r"""
CASE WHEN regexp_full_match(concat_ws('-', ingest_year, ingest_month, ingest_day), '\d{4}-\d{2}-\d{2}')
      AND ingest_year <> '0000'
     THEN try_cast(concat_ws('-', ingest_year, ingest_month, ingest_day) AS DATE) END"""

_LISTINGS = f"""
dated AS (SELECT *, {REAL_DATE} AS feed_date FROM station_landing WHERE feed_date IS NOT NULL),
listings AS (
    SELECT DISTINCT vendor_station_id, erp_station_number, feed_date
    FROM dated WHERE trim(vendor_station_id, ' ') <> '' AND trim(erp_station_number, ' ') <> ''
)"""

_PAIR = "vendor_station_id, erp_station_number"
_PARTS = "ingest_year, ingest_month, ingest_day"
_LATEST_DAY = "ingest_year DESC, ingest_month DESC, ingest_day DESC"
_TIES = "raw_line DESC, header DESC"
_STORED_LANDING = """(
    SELECT * REPLACE (nullif(ingest_year, '') AS ingest_year, nullif(ingest_month, '') AS ingest_month,
                      nullif(ingest_day, '') AS ingest_day)
    FROM station_landing
)"""

STATION_DROP_READ = f"""
WITH {DROP_RECORDS} SELECT file_path, {_PAIR}, station_name, sales_area, remark, {_PARTS} FROM records
"""

STATION_INGEST = f"""
WITH {DROP_RECORDS}
SELECT {_PAIR}, station_name, sales_area, TIMESTAMP '2026-11-30' AS ingest_timestamp, {_PARTS}
FROM records QUALIFY row_number() OVER (PARTITION BY {_PAIR} ORDER BY {_LATEST_DAY}, {_TIES}) = 1
"""

STATION_INGEST_INCREMENTAL = f"""
WITH {DROP_RECORDS}
SELECT {_PAIR}, station_name, sales_area,
       if(arrived_at < TIMESTAMP '2026-10-01', TIMESTAMP '2026-10-01', TIMESTAMP '2026-11-30') AS ingest_timestamp,
       {_PARTS}
FROM records QUALIFY row_number() OVER (PARTITION BY {_PAIR}, ingest_timestamp ORDER BY {_LATEST_DAY}, {_TIES}) = 1
"""

STATION_LANDING_BACKFILL = f"""
WITH {DROP_RECORDS},
corrections AS (
    SELECT {_PAIR}, station_name, sales_area, TIMESTAMP '2026-11-30' AS ingest_timestamp, {_PARTS}
    FROM records QUALIFY row_number() OVER (PARTITION BY {_PAIR}, {_PARTS} ORDER BY arrived_at DESC, {_TIES}) = 1
)
SELECT * EXCLUDE (is_new)
FROM (SELECT *, false AS is_new FROM {_STORED_LANDING} UNION ALL BY NAME SELECT *, true AS is_new FROM corrections)
QUALIFY is_new = max(is_new) OVER (PARTITION BY {_PAIR}, {_PARTS})
"""

STATION_LANDING_COMPACT = f"SELECT DISTINCT * FROM {_STORED_LANDING}"

STATION_LANDING_REGISTER = f"""
SELECT {_PARTS}, count(*) AS row_count, if(min(ingest_timestamp) < TIMESTAMP '2026-08-01', 1, 2) AS first_crawl
FROM {_STORED_LANDING} GROUP BY {_PARTS}
"""

STATION_PUBLISH = f"""
SELECT {_PAIR}, ingest_timestamp FROM station_landing
UNION ALL
SELECT {_PAIR}, ingest_timestamp FROM station_published WHERE NOT EXISTS (FROM station_landing)
"""

STATION_PUBLISH_INCREMENTAL = f"""
WITH loads AS (
    SELECT {_PAIR}, ingest_timestamp, if(ingest_timestamp < TIMESTAMP '2026-08-01', 1, 2) AS run FROM station_landing
    UNION ALL SELECT {_PAIR}, ingest_timestamp, 0 FROM station_published
)
SELECT run_number, {_PAIR}, ingest_timestamp FROM loads, (VALUES (1), (2), (3)) runs(run_number)
WHERE run = (SELECT max(run) FROM loads WHERE run <= run_number)
"""

STATION_PUBLISH_DIFF = f"""
WITH sides AS (
    SELECT {_PAIR}, change_type,
           count(*) AS row_count, min(ingest_timestamp) AS first_ingest, max(ingest_timestamp) AS last_ingest
    FROM (
        SELECT {_PAIR}, ingest_timestamp, 'added' AS change_type FROM station_landing
        UNION ALL SELECT {_PAIR}, ingest_timestamp, 'removed' FROM station_published
    )
    GROUP BY ALL
)
SELECT * FROM sides WHERE EXISTS (FROM station_landing) QUALIFY count(*) OVER (PARTITION BY {_PAIR}) = 1
"""

STATION_PUBLISH_UPSERT = f"""
WITH landed AS (SELECT {_PAIR}, max(ingest_timestamp) AS latest FROM station_landing GROUP BY ALL),
     stored AS (SELECT {_PAIR}, max(ingest_timestamp) AS latest FROM station_published GROUP BY ALL)
SELECT coalesce(l.vendor_station_id, s.vendor_station_id) AS vendor_station_id,
       coalesce(l.erp_station_number, s.erp_station_number) AS erp_station_number,
       greatest(l.latest, s.latest) AS ingest_timestamp,
       CASE WHEN s.latest IS NULL THEN 'inserted' WHEN l.latest > s.latest THEN 'updated' ELSE 'kept' END AS last_action
FROM landed l FULL JOIN stored s
  ON l.vendor_station_id IS NOT DISTINCT FROM s.vendor_station_id
 AND l.erp_station_number IS NOT DISTINCT FROM s.erp_station_number
"""

STATION_SCHEMA_DISCOVERY = f"""
WITH {DROP_RECORDS},
placed AS (
    SELECT file_path, arrived_at, column_name, list_position(names, column_name) AS place
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM headers) WHERE column_name <> ''
)
SELECT column_name, count(DISTINCT file_path) AS file_count, min(place) AS min_position, max(place) AS max_position,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       count(nullif(fields[place], '')) AS filled_values, max(length(nullif(fields[place], '')))::INT AS max_length
FROM placed LEFT JOIN records USING (file_path, arrived_at) GROUP BY column_name
"""

STATION_DROP_FILE_AUDIT = f"""
WITH {DROP_RECORDS},
counted AS (
    SELECT file_path, count(*) AS n, count(*) FILTER (len(fields) <> len(names)) AS ragged,
           count(DISTINCT [{_PAIR}]) AS pairs
    FROM records GROUP BY file_path
),
files AS (
    SELECT file_path, first_value(file_path) OVER (PARTITION BY file_text ORDER BY arrived_at, file_path) AS original
    FROM station_drop_files
)
SELECT file_path, {REAL_DATE} AS path_date,
       coalesce(n, 0) AS record_count, coalesce(ragged, 0) AS ragged_records, coalesce(pairs, 0) AS distinct_pairs,
       CASE WHEN n > 0 AND original <> file_path THEN original END AS copy_of,
       CASE WHEN names IS NULL THEN 'empty'
            WHEN NOT list_has_all(names, ['vendor_station_id', 'erp_station_number']) THEN 'missing_key_column'
            WHEN n IS NULL THEN 'no_records'
            WHEN path_date IS NULL THEN 'undated'
            ELSE 'ok' END AS status
FROM files JOIN paths USING (file_path) LEFT JOIN headers USING (file_path) LEFT JOIN counted USING (file_path)
"""

STATION_DROP_QUARANTINE = f"""
WITH {DROP_RECORDS}
SELECT file_path, line_number, raw_line,
       CASE WHEN raw_line = header THEN 'repeated_header'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN list_bool_or([coalesce(trim(id, ' '), '') = '' FOR id IN [{_PAIR}]]) THEN 'missing_id'
            WHEN list_bool_or([id LIKE ' %' OR id LIKE '% ' FOR id IN [{_PAIR}]]) THEN 'padded_id' END AS reason
FROM records WHERE reason IS NOT NULL
"""

STATION_CURRENT_MAPPING = f"""
SELECT *, count(*) OVER (PARTITION BY {_PAIR}) AS landed_rows
FROM station_landing
QUALIFY row_number() OVER (
    PARTITION BY {_PAIR} ORDER BY {_LATEST_DAY}, ingest_timestamp DESC, station_name DESC, sales_area DESC
) = 1
"""

STATION_NUMBER_LOOKUP = f"""
WITH {_LISTINGS},
pairs AS (
    SELECT upper(trim(vendor_station_id, ' ')) AS id, ltrim(trim(erp_station_number, ' '), '0') AS num,
           max(feed_date) AS last_listed, count(DISTINCT feed_date) AS listings
    FROM dated WHERE id <> '' AND num <> '' GROUP BY 1, 2
)
SELECT id AS vendor_station_id, num AS erp_station_number, last_listed, listings,
       count(*) OVER (PARTITION BY id) AS numbers, count(*) OVER (PARTITION BY id, last_listed) > 1 AS is_contested
FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_listed DESC, listings DESC, num DESC) = 1
"""

STATION_MAPPING_CONFLICTS = f"""
WITH {_LISTINGS},
days AS (
    SELECT id_column, id_value, feed_date AS last_conflict_date,
           count(*) AS counterparts, min(other) AS least_counterpart, max(other) AS greatest_counterpart
    FROM (
        SELECT 'vendor_station_id' AS id_column, vendor_station_id AS id_value, erp_station_number AS other, feed_date
        FROM listings
        UNION ALL SELECT 'erp_station_number', erp_station_number, vendor_station_id, feed_date FROM listings
    )
    GROUP BY ALL HAVING count(*) > 1
)
SELECT id_column, id_value, count(*) OVER (PARTITION BY id_column, id_value) AS conflict_days,
       * EXCLUDE (id_column, id_value)
FROM days QUALIFY last_conflict_date = max(last_conflict_date) OVER (PARTITION BY id_column, id_value)
"""

STATION_MAPPING_HISTORY = f"""
WITH {_LISTINGS},
days AS (SELECT vendor_station_id, feed_date, list(erp_station_number) AS numbers FROM listings GROUP BY ALL),
ended AS (
    SELECT *, (SELECT min(d.feed_date) FROM days d
               WHERE d.vendor_station_id = l.vendor_station_id AND d.feed_date > l.feed_date
                 AND NOT list_contains(d.numbers, l.erp_station_number)) AS first_miss
    FROM listings l
)
SELECT {_PAIR}, min(feed_date) AS valid_from, coalesce(first_miss, DATE '9999-12-31') AS valid_to,
       count(*) AS listings, first_miss IS NULL AS is_current
FROM ended GROUP BY {_PAIR}, first_miss
"""

STATION_FEED_CALENDAR = f"""
WITH {_LISTINGS},
marked AS (SELECT *, [{_PAIR}] AS pair, min(feed_date) OVER (PARTITION BY {_PAIR}) AS first_date FROM dated),
days AS (SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE AS feed_date FROM dated)
SELECT feed_date, count(pair) AS row_count, count(DISTINCT pair) AS distinct_pairs,
       count(DISTINCT pair) FILTER (first_date = feed_date) AS new_pairs,
       count(DISTINCT ingest_timestamp) AS run_count,
       count(*) FILTER (ingest_timestamp::DATE > feed_date) AS late_rows, count(pair) = 0 AS is_missing
FROM days LEFT JOIN marked USING (feed_date) GROUP BY feed_date
"""

STATION_SITE_GROUPS = """
WITH RECURSIVE ids AS (
    SELECT DISTINCT upper(trim(vendor_station_id, ' ')) AS id,
           nullif(ltrim(trim(erp_station_number, ' '), '0'), '') AS num
    FROM station_landing WHERE trim(vendor_station_id, ' ') <> ''
),
reach AS (
    SELECT id, id AS other FROM ids
    UNION
    SELECT reach.id, b.id FROM reach JOIN ids a ON a.id = reach.other JOIN ids b ON b.num = a.num
)
SELECT reach.id AS vendor_station_id, min(other) AS site_id,
       count(DISTINCT other) AS vendor_ids, count(DISTINCT num) AS erp_numbers
FROM reach JOIN ids ON ids.id = reach.other GROUP BY reach.id
"""
