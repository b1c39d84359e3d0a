SELECT breakdown, level,
    count(*) AS casualties,
    count(*) FILTER (casualty_severity_key = 1) AS fatal,
    count(*) FILTER (casualty_severity_key = 2) AS serious,
    count(*) FILTER (casualty_severity_key = 3) AS slight,
    round_even((fatal + serious) / casualties * 100 * 10, 0) / 10 AS ksi_pct,
    CASE WHEN breakdown = 'age_band' THEN list_position(
        ['0-5', '6-10', '11-15', '16-20', '21-25', '26-35', '36-45', '46-55', '56-65', '66-75', 'Over 75'], level
    ) END AS position
FROM casualty_vehicles
UNPIVOT (level FOR breakdown IN (vehicle_category, casualty_class, age_band_of_casualty AS 'age_band'))
WHERE (breakdown, level) <> ('age_band', 'Unknown')
GROUP BY breakdown, level
