WITH trained AS (
    SELECT feature, count(*) FILTER (level = 'Unknown') / count(*) AS missing, min(value) AS low, max(value) AS high
    FROM train_values
    GROUP BY feature
), rates AS (
    SELECT feature,
        count(*) FILTER (level = 'Unknown') / count(*) AS missing_rate,
        missing AS reference_missing_rate,
        count(*) FILTER (level = 'Unknown') / count(*) - missing AS missing_rate_increase,
        count(*) FILTER (value < low OR value > high) / count(*) AS out_of_range_rate,
        count(*) FILTER (kind <> 'number' AND share IS NULL) / count(*) AS unseen_category_rate
    FROM recent_values
    JOIN trained USING (feature)
    LEFT JOIN categorical_profile USING (feature, level)
    GROUP BY feature, missing
)
SELECT feature, round_even(COLUMNS(* EXCLUDE (feature)) * 1e4, 0) / 1e4 FROM rates
