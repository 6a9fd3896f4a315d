SELECT source_flag, element, year(obs_date)::INT AS obs_year,
       count(*) AS n_rows,
       count(*) - count(DISTINCT d) AS n_repeats,
       count(*) FILTER (value IS NULL OR isnan(value) OR value = -9999) AS n_missing,
       count(quality_flag) AS n_flagged,
       count(quality_flag) / count(*) AS flagged_share
FROM daily d
GROUP BY ALL
