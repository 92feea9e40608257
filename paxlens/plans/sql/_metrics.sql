-- Scores per group g of `outcomes`; the AUC comes from the positives' mean ranks.
tallies AS (
    SELECT g, count(*) AS support, count(DISTINCT margin) AS n_margins,
        count(*) FILTER (satisfied = 1) AS p, count(*) FILTER (satisfied = 0) AS n,
        count(*) FILTER (satisfied = 1 AND margin > 0) AS tp,
        count(*) FILTER (satisfied = 0 AND margin > 0) AS fp,
        n - fp AS tn, p - tp AS fn,
        (sum(satisfied * mid_rank) - p * (p + 1) / 2) / nullif(p * n, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY g ORDER BY margin)
            + (count(*) OVER (PARTITION BY g, margin) - 1) / 2 AS mid_rank
        FROM outcomes
    )
    GROUP BY g
),
metrics AS (
    SELECT *,
        if(tp = 0, 0, tp / (tp + fp)) AS precision_1, if(tn = 0, 0, tn / (tn + fn)) AS precision_0,
        if(tp = 0, 0, tp / p) AS recall_1, if(tn = 0, 0, tn / n) AS recall_0,
        if(tp = 0, 0, 2 / (1 / precision_1 + 1 / recall_1)) AS f1_1,
        if(tn = 0, 0, 2 / (1 / precision_0 + 1 / recall_0)) AS f1_0,
        (tp + tn) / support AS accuracy,
        (precision_1 * p + precision_0 * n) / support AS weighted_precision,
        (recall_1 * p + recall_0 * n) / support AS weighted_recall,
        (f1_1 * p + f1_0 * n) / support AS weighted_f1
    FROM tallies
)
