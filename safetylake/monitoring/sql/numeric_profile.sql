WITH sorted AS (
    SELECT feature, list(value ORDER BY value) FILTER (value IS NOT NULL) AS v, count(value) AS n,
        avg((value IS NULL)::INTEGER) AS missing_rate,
        min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM train_values
    WHERE kind = 'number'
    GROUP BY feature
), deciles AS (
    SELECT *, list_sort(list_distinct([
        v[tenths // 10 + 1] + (v[(tenths + 9) // 10 + 1] - v[tenths // 10 + 1]) * (tenths % 10 / 10)
        FOR tenths IN [(n - 1) * k FOR k IN range(11)]
    ]))[2:-2] AS edges
    FROM sorted
), bins AS (
    SELECT *, unnest(range(len(edges) + 1))::INTEGER AS bin,
        unnest(list_prepend(NULL, edges)) AS lower_edge, unnest(list_append(edges, NULL)) AS upper_edge
    FROM deciles
)
SELECT feature, bin, lower_edge, upper_edge,
    coalesce(len([x FOR x IN v IF coalesce(x >= lower_edge, true) AND coalesce(x < upper_edge, true)]) / n, 0) AS share,
    missing_rate, min_value, max_value, mean_value
FROM bins
