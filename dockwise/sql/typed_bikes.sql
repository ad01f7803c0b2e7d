-- Typed bikes: numeric id, trimmed upper-case model and colour.
SELECT
    TRY_CAST(TRY_CAST(trim(bike_id) AS DECIMAL(38, 0)) AS BIGINT) AS bike_id,
    trim(upper(bike_model)) AS bike_model,
    trim(upper(bike_color)) AS bike_color
FROM bike_raw
