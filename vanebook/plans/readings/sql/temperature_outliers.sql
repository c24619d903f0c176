-- uses: usable_temperatures
WITH levels AS (
    SELECT station_id, sorted[(len(sorted) + 1) // 2] AS station_median,
           list_sort([abs(x - station_median) FOR x IN sorted])[(len(sorted) + 1) // 2] AS station_mad
    FROM (SELECT station_id, list_sort(list(temperature)) AS sorted FROM usable_temperatures GROUP BY station_id)
    WHERE len(sorted) >= 10
)
SELECT * FROM usable_temperatures JOIN levels USING (station_id)
WHERE abs(temperature - station_median) > 6 * greatest(station_mad, 0.5) + 0.000001
