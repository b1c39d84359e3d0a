SELECT feature, level, count(*) AS row_count,
    round_even(count(*) / sum(count(*)) OVER per_feature * 1e6, 0) / 1e6 AS share,
    sum(count(*) FILTER (level = 'Unknown')) OVER per_feature / sum(count(*)) OVER per_feature AS missing_rate
FROM train_values
WHERE kind <> 'number'
GROUP BY feature, level
WINDOW per_feature AS (PARTITION BY feature)
