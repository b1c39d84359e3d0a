SELECT vehicle_category, casualty_class, casualty_severity, count(*) AS casualties
FROM casualty_vehicles
GROUP BY ALL
