WITH points AS (
    SELECT storagetk, used_mb, snapshot_day - (SELECT max(fulldate) FROM date_dimension WHERE latest = 1) AS day
    FROM daily_array_use
)
SELECT storagetk, count(*) AS days_fitted, regr_slope(used_mb, day) AS growth_mb_per_day,
       regr_intercept(used_mb, day) AS fitted_mb, fitted_mb + 30 * growth_mb_per_day AS forecast_mb
FROM points
WHERE day <= 0
GROUP BY storagetk
HAVING days_fitted >= 7
