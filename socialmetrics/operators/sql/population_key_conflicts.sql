SELECT Jahr, ID_Gemeinde, count(*)::BIGINT AS rows,
       (count(DISTINCT Einwohnerzahl) + max(CASE WHEN Einwohnerzahl IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values,
       (count(DISTINCT Einwohnerzahl) + max(CASE WHEN Einwohnerzahl IS NULL THEN 1 ELSE 0 END)) > 1 AS conflict
FROM municipality_population
WHERE Jahr IS NOT NULL AND ID_Gemeinde IS NOT NULL
GROUP BY Jahr, ID_Gemeinde
HAVING count(*) >= 2
