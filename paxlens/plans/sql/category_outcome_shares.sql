WITH $views
SELECT feature, level, $shares, (SELECT avg(satisfied) FROM train) AS overall_share
FROM (SELECT satisfied, COLUMNS(* EXCLUDE satisfied)::VARCHAR FROM train)
    UNPIVOT (level FOR feature IN (gender, is_loyal_customer, is_personal_travel, class))
GROUP BY feature, level
