"""Independent DuckDB SQL reference implementations of the sales queries, over the dataset's tables."""

from fleetloom.dimension.sql import DIMENSION_SURROGATE_KEYS, VEHICLE_DIMENSION_MERGE
from fleetloom.stations.sql import REAL_DATE, STATION_LANDING_BACKFILL
from fleetloom.vehicles.sql import ODOMETER_STEPS, VEHICLE_KEY, VEHICLE_MONTHLY_DISTANCE

# Shared SQL fragments: deduplicated sales, quantities by unit, and the station number and vehicle version lookups.
# @ is a placeholder for the lookup table.
TIDY_SALES = f"""sales AS (
    SELECT DISTINCT sale_id, sold_at, nullif(upper(trim(vendor_station_id, ' ')), '') AS vendor_station_id,
           {VEHICLE_KEY} AS vehicle_key, quantity_milli, unit, amount_cents, upper(trim(unit, ' ')) AS tidy_unit
    FROM fuel_sales
)"""
QUANTITIES = """coalesce(sum(quantity_milli) FILTER (tidy_unit = 'L'), 0)::BIGINT AS millilitres,
    coalesce(sum(quantity_milli) FILTER (tidy_unit = 'KWH'), 0)::BIGINT AS watt_hours"""
NUMBER_OF_SALE = f"""(
    SELECT sale_id, num AS erp_station_number FROM sales JOIN (
        SELECT DISTINCT upper(trim(vendor_station_id, ' ')) AS id, ltrim(trim(erp_station_number, ' '), '0') AS num,
               {REAL_DATE} AS day
        FROM @
    ) ON id = vendor_station_id AND num <> '' AND day <= sold_at::DATE
    GROUP BY sale_id, num
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY max(day) DESC, count(*) DESC, num DESC) = 1
)"""
_VERSION_OF_SALE = f"""(
    SELECT sale_id, version_id, upper(trim(power_supply, ' ')) AS supply, tank_capacity, battery_capacity
    FROM sales s JOIN @ d ON d.vehicle_key = s.vehicle_key AND valid_from <= sold_at AND sold_at < valid_to
    JOIN ({DIMENSION_SURROGATE_KEYS}) k
      ON k.vehicle_key = d.vehicle_key AND k.last_modified_date IS NOT DISTINCT FROM d.last_modified_date
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY valid_from DESC, d.last_modified_date DESC) = 1
)"""
_AS_LOADED = f"""sales
LEFT JOIN {NUMBER_OF_SALE.replace("@", "station_landing")} n USING (sale_id)
LEFT JOIN {_VERSION_OF_SALE.replace("@", "vehicle_dimension")} v USING (sale_id)"""

FUEL_SALES_ENRICH = f"""
WITH {TIDY_SALES}
SELECT sale_id, sold_at, vendor_station_id, erp_station_number, vehicle_key, version_id,
       quantity_milli, unit, amount_cents
FROM {_AS_LOADED}
"""

FUEL_SALES_RESTATE = f"""
WITH {TIDY_SALES}
SELECT sale_id, sold_at, amount_cents,
       n.erp_station_number AS old_erp_station_number, m.erp_station_number AS new_erp_station_number,
       v.version_id AS old_version_id, w.version_id AS new_version_id
FROM {_AS_LOADED}
LEFT JOIN {NUMBER_OF_SALE.replace("@", f"({STATION_LANDING_BACKFILL})")} m USING (sale_id)
LEFT JOIN {_VERSION_OF_SALE.replace("@", f"({VEHICLE_DIMENSION_MERGE})")} w USING (sale_id)
WHERE n.erp_station_number IS DISTINCT FROM m.erp_station_number OR v.version_id IS DISTINCT FROM w.version_id
"""

FUEL_CARD_MISUSE = f"""
WITH {TIDY_SALES},
judged AS (
    SELECT *, [
        if(version_id IS NULL, 'no_valid_version', NULL),
        if(tidy_unit = 'L' AND supply = 'ELECTRIC'
           OR tidy_unit = 'KWH' AND supply IN ('PETROL', 'DIESEL', 'GAS', 'HYBRID'), 'wrong_energy', NULL),
        if(tidy_unit = 'L' AND tank_capacity > 0 AND quantity_milli > 1000::BIGINT * tank_capacity
           OR tidy_unit = 'KWH' AND battery_capacity > 0 AND quantity_milli > 1000::BIGINT * battery_capacity,
           'over_capacity', NULL),
        if(lag(sold_at) OVER w >= sold_at - INTERVAL 30 MINUTES AND lag(vendor_station_id) OVER w <> vendor_station_id,
           'two_stations', NULL)
    ] AS rules
    FROM {_AS_LOADED}
    WHERE vehicle_key IS NOT NULL AND sold_at IS NOT NULL AND quantity_milli > 0
    WINDOW w AS (PARTITION BY vehicle_key ORDER BY sold_at, sale_id)
)
FROM (SELECT sale_id, unnest(rules) AS rule_name, vehicle_key, sold_at, amount_cents FROM judged)
WHERE rule_name IS NOT NULL
"""

VEHICLE_ENERGY_USE = f"""
WITH {TIDY_SALES}, {ODOMETER_STEPS},
bought AS (
    SELECT steps.vehicle_key, date_trunc('month', delivery_date)::DATE AS month_start, count(sale_id) AS sale_count,
           coalesce(sum(amount_cents), 0)::BIGINT AS cost_cents, {QUANTITIES}
    FROM steps LEFT JOIN sales
      ON sales.vehicle_key = steps.vehicle_key AND accepted AND sold_at >= since AND sold_at < delivery_date
    GROUP BY 1, 2
)
SELECT vehicle_key, month_start, distance_km, sale_count, cost_cents, millilitres, watt_hours,
       if(distance_km * sale_count > 0, millilitres / (10 * distance_km), NULL) AS litres_per_100km,
       if(distance_km * sale_count > 0, watt_hours / (10 * distance_km), NULL) AS kwh_per_100km,
       if(distance_km * sale_count > 0, cost_cents / distance_km, NULL) AS cents_per_km
FROM ({VEHICLE_MONTHLY_DISTANCE}) JOIN bought USING (vehicle_key, month_start)
"""
