-- uses: inactive_spells
WITH spread AS (
    SELECT *, TIMESTAMP '2024-06-15' AS as_of,
           unnest(generate_series(
               date_trunc('month', spell_from), least(spell_to, TIMESTAMP '2024-06-15'), INTERVAL 1 MONTH
           )) AS month_from
    FROM inactive_spells
), measured AS (
    SELECT object_number, month_from, least(month_from + INTERVAL 1 MONTH, as_of) AS month_to,
           epoch_us(least(spell_to, month_to)) - epoch_us(greatest(spell_from, month_from)) AS micros
    FROM spread
)
SELECT object_number, month_from::DATE AS month_start, sum(micros) / 3600e6 AS inactive_hours,
       sum(micros) / (epoch_us(month_to) - epoch_us(month_from)) AS inactive_share
FROM measured
WHERE micros > 0
GROUP BY object_number, month_from, month_to
