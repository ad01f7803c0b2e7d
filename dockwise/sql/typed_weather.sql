-- Typed hourly weather readings.
SELECT
    ts AS weather_timestamp,
    CAST(ts AS DATE) AS weather_date,
    CAST(hour(ts) AS INTEGER) AS weather_hour,
    season_code,
    CASE season_code WHEN 1 THEN 'Spring' WHEN 2 THEN 'Summer' WHEN 3 THEN 'Fall' WHEN 4 THEN 'Winter'
         ELSE 'Unknown' END AS season_desc,
    CASE WHEN lower(trim(holiday)) IN ('1', 't', 'true', 'y', 'yes') THEN TRUE
         WHEN lower(trim(holiday)) IN ('0', 'f', 'false', 'n', 'no') THEN FALSE END AS is_holiday,
    CASE WHEN lower(trim(workingday)) IN ('1', 't', 'true', 'y', 'yes') THEN TRUE
         WHEN lower(trim(workingday)) IN ('0', 'f', 'false', 'n', 'no') THEN FALSE END AS is_workingday,
    weather_code,
    CASE weather_code WHEN 1 THEN 'Clear/Partly Cloudy' WHEN 2 THEN 'Mist'
         WHEN 3 THEN 'Light Snow/Light Rain' WHEN 4 THEN 'Heavy Rain/Snow/Hail/Thunderstorm'
         ELSE 'Unknown' END AS weather_desc,
    TRY_CAST(trim(temp) AS DOUBLE) AS temp_celsius,
    TRY_CAST(trim(atemp) AS DOUBLE) AS atemp_celsius,
    TRY_CAST(TRY_CAST(trim(humidity) AS DECIMAL(38, 0)) AS BIGINT) AS humidity_percent,
    TRY_CAST(trim(windspeed) AS DOUBLE) AS windspeed,
    TRY_CAST(TRY_CAST(trim(casual) AS DECIMAL(38, 0)) AS BIGINT) AS casual_users,
    TRY_CAST(TRY_CAST(trim(registered) AS DECIMAL(38, 0)) AS BIGINT) AS registered_users,
    TRY_CAST(TRY_CAST(trim(conteo) AS DECIMAL(38, 0)) AS BIGINT) AS total_users
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts,
        TRY_CAST(TRY_CAST(trim(season) AS DECIMAL(38, 0)) AS BIGINT) AS season_code,
        TRY_CAST(TRY_CAST(trim(weather) AS DECIMAL(38, 0)) AS BIGINT) AS weather_code
    FROM weather_raw
)
