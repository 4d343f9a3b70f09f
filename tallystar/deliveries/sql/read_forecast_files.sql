SELECT file_id, record_pos, try_cast(record ->> 'Year' AS INT) AS forecast_year,
       record ->> 'CountryRegion' AS country_region, record ->> 'Brand' AS brand,
       try_cast(record ->> 'Forecast' AS DECIMAL(18, 4)) AS forecast
FROM json_elements JOIN array_files USING (file_id)
WHERE kind = 'forecast' AND file_id NOT IN (
    SELECT file_id FROM json_elements
    WHERE json_type(record, '$.Year') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
       OR json_type(record, '$.Forecast') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
