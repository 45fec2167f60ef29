-- Target SD as 1% of the target mean, rounded to two places.
SELECT analyte_id, CAST(round(analyte_mean * 0.01, 2) AS DECIMAL(18, 2)) AS analyte_sd FROM analytes
