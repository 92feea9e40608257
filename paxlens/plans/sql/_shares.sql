count(satisfied) AS n, count(*) FILTER (satisfied = 1) AS n_satisfied,
    avg(satisfied) AS satisfied_share
