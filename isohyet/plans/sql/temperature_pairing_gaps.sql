SELECT station_id,
       count(tmax + tmin) AS n_both,
       count(*) FILTER (tmax IS NULL) AS n_tmin_only,
       count(*) FILTER (tmin IS NULL) AS n_tmax_only,
       count(*) FILTER (tmin > tmax) AS n_inverted,
       EXISTS (SELECT 1 FROM stations s WHERE s.station_id = d.station_id
               AND (gsn_flag = 'GSN' OR hcn_crn_flag IN ('HCN', 'CRN'))) AS in_network
FROM (
    SELECT station_id, obs_date,
           max(value) FILTER (element = 'TMAX') AS tmax,
           min(value) FILTER (element = 'TMIN') AS tmin
    FROM measured WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL
) d
GROUP BY station_id
