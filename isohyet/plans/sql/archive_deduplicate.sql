SELECT *, count(*) AS n_copies FROM daily GROUP BY ALL
