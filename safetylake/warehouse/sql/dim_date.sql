WITH days AS (
    SELECT unnest(generate_series(min(collision_date), max(collision_date), INTERVAL 1 DAY))::DATE AS d
    FROM clean_collisions
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date, year(d)::INTEGER AS year,
    quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, monthname(d) AS month_name,
    day(d)::INTEGER AS day_of_month, isodow(d)::INTEGER AS weekday_num, dayname(d) AS weekday_name,
    isodow(d) >= 6 AS is_weekend,
    CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) <= 5 THEN 'Spring'
        WHEN month(d) <= 8 THEN 'Summer' ELSE 'Autumn' END AS season
FROM days
