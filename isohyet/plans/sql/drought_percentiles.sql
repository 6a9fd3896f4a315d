WITH complete AS (
    SELECT *, obs_year * 12 + obs_month AS month_number
    FROM monthly_means WHERE element = 'PRCP' AND n_days >= 20
), runs AS (
    SELECT station_id, ending.obs_year, ending.obs_month, avg(member.mean_value) AS mean_prcp
    FROM complete ending JOIN complete member USING (station_id)
    WHERE ending.month_number - member.month_number BETWEEN 0 AND 2
    GROUP BY ALL
    HAVING count(*) = 3
)
SELECT station_id, own.obs_year, obs_month, own.mean_prcp, count(*) AS n_years,
       100 * ((sum(1 + sign(round(own.mean_prcp, 6) - round(other.mean_prcp, 6))) + 1) / 2 - 0.44)
           / (count(*) + 0.12) AS percentile
FROM runs own JOIN runs other USING (station_id, obs_month)
GROUP BY ALL
HAVING n_years >= 5
