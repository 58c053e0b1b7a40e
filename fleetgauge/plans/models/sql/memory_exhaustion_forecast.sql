WITH points AS (
    SELECT cl_name, timezone('UTC', pulledat)::DATE AS day, min(memory_gb) AS gb FROM memory_readings GROUP BY ALL
)
SELECT cl_name, count(DISTINCT later.day) + 1 AS days_fitted,
       median((later.gb - earlier.gb) / (later.day - earlier.day)) AS trend_gb_per_day,
       arg_max(later.gb, later.day) AS last_gb,
       CASE WHEN last_gb <= 0 THEN 0 WHEN trend_gb_per_day < -0.000001 THEN last_gb / -trend_gb_per_day END
           AS days_left
FROM points earlier
JOIN points later USING (cl_name)
WHERE earlier.day < later.day
GROUP BY cl_name
HAVING days_fitted >= 7
