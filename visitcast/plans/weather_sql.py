"""DuckDB reference queries for the jobs in :mod:`visitcast.plans.weather`."""

from visitcast.plans.shared_sql import LATEST_APPOINTMENTS, VISITS

_SUCCESSFUL_RESPONSES = """
served AS MATERIALIZED (
    SELECT DISTINCT * FROM weather_responses
    WHERE http_status = 200
        AND CASE WHEN json_valid(body_text) THEN json_type(body_text) = 'OBJECT' END
),
listed AS (
    SELECT response_id, target_ts, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(body_text, '$.list[*]') AS items FROM served)
    WHERE NOT json_exists(body_text, '$.daily')
)"""


def _json_number_sql(json_expr: str, path: str, default: str = "0") -> str:
    return f"""CASE WHEN NOT json_exists({json_expr}, '{path}') THEN {default}
        WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN ({json_expr} ->> '{path}')::DOUBLE END"""


def _precipitation_sql(field: str, subfield: str) -> str:
    return f"""CASE WHEN json_type(entry, '$.{field}') = 'OBJECT'
        THEN {_json_number_sql("entry", f'$.{field}."{subfield}"')} ELSE {_json_number_sql("entry", f"$.{field}")} END"""


def _weather_text_sql(field: str) -> str:
    path = f"$.weather[0].{field}"
    return f"""CASE WHEN NOT json_exists(entry, '$.weather') THEN 'unknown'
        WHEN json_type(entry, '$.weather[0]') IS DISTINCT FROM 'OBJECT' THEN NULL
        WHEN NOT json_exists(entry, '{path}') THEN 'unknown'
        WHEN json_type(entry, '{path}') = 'VARCHAR' THEN entry ->> '{path}' END"""


WEATHER_RESPONSE_RECORDS = f"""
WITH {_SUCCESSFUL_RESPONSES},
nearest AS (
    SELECT response_id, first(item ORDER BY gap, place) AS item
    FROM (SELECT *, abs({_json_number_sql("item", "$.dt", "NULL")} - epoch(target_ts)) AS gap FROM listed)
    GROUP BY response_id HAVING count(gap) = count(*)
),
readings AS (
    SELECT response_id, {_precipitation_sql("temp", "min")} AS low, {_precipitation_sql("temp", "max")} AS high,
        CASE WHEN json_type(entry, '$.rain') = 'NULL' THEN 0 ELSE {_precipitation_sql("rain", "1h")} END AS rain,
        {_weather_text_sql("main")} AS main, {_weather_text_sql("description")} AS description,
        (low + high) / 2 AS mean,
        json_type(entry) IS DISTINCT FROM 'OBJECT' OR mean + rain IS NULL OR main || description IS NULL
            AS is_default
    FROM (
        SELECT response_id, coalesce(json_extract(body_text, '$.daily[0]'), item) AS entry
        FROM served LEFT JOIN nearest USING (response_id)
    )
)
SELECT response_id,
    if(is_default, 20, mean) AS average_temp_day, if(is_default, 25, high) AS max_temp_day,
    if(is_default, 0, rain) AS average_rain_day, if(is_default, 0, rain) AS max_rain_day,
    CASE WHEN is_default THEN 'unknown' WHEN rain = 0 THEN 'no_rain' WHEN rain < 2.5 THEN 'light'
        WHEN rain < 7.6 THEN 'moderate' ELSE 'heavy' END AS rain_intensity,
    CASE WHEN is_default THEN 'unknown' WHEN mean < 20 THEN 'mild' WHEN mean < 25 THEN 'moderate'
        WHEN mean < 30 THEN 'high' ELSE 'extreme' END AS heat_intensity,
    if(is_default, 'unknown', main) AS weather_condition,
    if(is_default, 'unknown', description) AS weather_description,
    is_default
FROM readings
"""

WEATHER_CACHE_UPSERT = f"""
SELECT lat, lon, target_ts::DATE AS weather_day, response_id, fetched_ts,
    if(fetched_ts < TIMESTAMP '2024-01-01', 1, 2) AS load_no, records.* EXCLUDE (response_id, is_default)
FROM weather_responses JOIN ({WEATHER_RESPONSE_RECORDS}) records USING (response_id)
QUALIFY row_number() OVER (PARTITION BY lat, lon, weather_day ORDER BY fetched_ts, response_id) = 1
"""


def join_weather_sql(source: str, columns: str) -> str:
    """Build a query that selects ``columns`` from an appointments relation and joins in the weather columns."""
    return f"""
WITH cached AS MATERIALIZED ({WEATHER_CACHE_UPSERT})
SELECT {columns}, own.response_id IS NOT NULL AS weather_found,
    coalesce(own.average_temp_day, 20) AS average_temp_day,
    coalesce(own.max_temp_day, 25) AS max_temp_day,
    coalesce(own.average_rain_day, 0) AS average_rain_day,
    coalesce(own.max_rain_day, 0) AS max_rain_day,
    coalesce(own.rain_intensity, 'unknown') AS rain_intensity,
    coalesce(own.heat_intensity, 'unknown') AS heat_intensity,
    coalesce(own.weather_condition, 'unknown') AS weather_condition,
    coalesce(own.weather_description, 'unknown') AS weather_description,
    eve.rain_intensity IS DISTINCT FROM 'no_rain' AS rainy_day_before,
    eve.weather_condition IS NOT DISTINCT FROM 'Thunderstorm' AS storm_day_before
FROM {source} LEFT JOIN clinics place USING (clinic_id)
LEFT JOIN cached own
    ON own.lat = place.lat AND own.lon = place.lon AND own.weather_day = appointment_ts::DATE
LEFT JOIN cached eve
    ON eve.lat = place.lat AND eve.lon = place.lon AND eve.weather_day = appointment_ts::DATE - 1
WHERE appointment_ts IS NOT NULL"""


WEATHER_ENRICHMENT = f"""
WITH {LATEST_APPOINTMENTS}
SELECT * FROM ({join_weather_sql("latest", "appointment_id, appointment_ts")})
"""

NOSHOW_BY_WEATHER = f"""
WITH {VISITS}
SELECT rain_intensity, heat_intensity, storm_day_before, count(*) AS visit_count,
    count(*) FILTER (label = 1) AS no_shows, avg(label) AS no_show_rate,
    avg(average_temp_day) AS mean_temp, avg(average_rain_day) AS mean_rain
FROM ({join_weather_sql("visits", "label")}) GROUP BY ALL
"""

WEATHER_REQUEST_PLAN = f"""
WITH {LATEST_APPOINTMENTS}, {_SUCCESSFUL_RESPONSES},
needed AS (
    SELECT lat, lon, moment::DATE AS weather_day, min(moment) AS earliest, count(*) AS lookup_count
    FROM (
        SELECT lat, lon, unnest([appointment_ts, appointment_ts - INTERVAL 1 DAY]) AS moment
        FROM latest JOIN clinics USING (clinic_id)
    )
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
)
SELECT lat, lon, weather_day, earliest AS target_ts,
    if(weather_day < DATE '2024-03-18', 'historical', 'forecast') AS endpoint, lookup_count,
    count(DISTINCT response_id) AS failed_attempts
FROM needed
ANTI JOIN (SELECT lat, lon, target_ts::DATE AS weather_day FROM served) USING (lat, lon, weather_day)
LEFT JOIN (SELECT lat, lon, target_ts::DATE AS weather_day, response_id FROM weather_responses)
    USING (lat, lon, weather_day)
GROUP BY ALL
"""

APPOINTMENT_NEAREST_FORECAST = f"""
WITH {LATEST_APPOINTMENTS}, {_SUCCESSFUL_RESPONSES},
forecasts AS (
    SELECT response_id, lat, lon, fetched_ts FROM served JOIN listed USING (response_id)
    GROUP BY ALL HAVING bool_and(coalesce(json_type(item, '$.dt') IN ('BIGINT', 'UBIGINT'), false))
),
chosen AS (
    SELECT appointment_id, appointment_ts,
        first(response_id ORDER BY fetched_ts DESC, response_id DESC) AS response_id
    FROM latest LEFT JOIN clinics place USING (clinic_id)
    LEFT JOIN forecasts ON forecasts.lat = place.lat AND forecasts.lon = place.lon
        AND fetched_ts <= appointment_ts - INTERVAL 1 DAY
    WHERE appointment_ts IS NOT NULL GROUP BY ALL
)
SELECT appointment_id, response_id,
    make_timestamp(TRY_CAST(item ->> '$.dt' AS BIGINT) * 1000000) AS forecast_ts,
    (epoch_us(forecast_ts) - epoch_us(appointment_ts)) / 1e6 AS gap_seconds,
    CASE WHEN json_type(item, '$.weather[0].main') = 'VARCHAR' THEN item ->> '$.weather[0].main'
        WHEN item IS NOT NULL THEN 'unknown' END AS weather_condition
FROM chosen LEFT JOIN listed USING (response_id)
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY abs(gap_seconds), place) = 1
"""
