WITH labels AS (
    SELECT DISTINCT GDENR AS nr, trim(GDENAME, ' ' || chr(9)) AS name
    FROM municipality_register
    WHERE GDENR IS NOT NULL
),
pop AS (
    SELECT DISTINCT Jahr, ID_Gemeinde, Einwohnerzahl
    FROM municipality_population
    WHERE Jahr IS NOT NULL AND ID_Gemeinde IS NOT NULL
),
enriched AS (
    SELECT c.*, p.Einwohnerzahl, l.name AS GDENAME,
           CASE WHEN c.N_Aufwand > 0 THEN 'SHDossier'
                WHEN c.N_Aufwand <= 0 THEN 'InkassoDossier' END AS case_type
    FROM case_records c
    JOIN labels l ON c.N_GemeindeNr = l.nr
    JOIN pop p ON p.Jahr = c.N_Jahr AND p.ID_Gemeinde = c.N_GemeindeNr
),
persons AS (
    SELECT N_Jahr AS year, case_type, count(*)::BIGINT AS Personen FROM enriched GROUP BY N_Jahr, case_type
),
per_municipality AS (
    SELECT N_Jahr, N_GemeindeNr, max(Einwohnerzahl) AS pop FROM enriched GROUP BY N_Jahr, N_GemeindeNr
),
per_year AS (
    SELECT N_Jahr AS year, CASE WHEN count(pop) = count(*) THEN sum(pop) END AS population FROM per_municipality GROUP BY N_Jahr
)
SELECT p.year, p.case_type, p.Personen, y.population::BIGINT AS population,
       p.Personen::DOUBLE / nullif(y.population::DOUBLE, 0) AS rate
FROM persons p JOIN per_year y ON p.year = y.year
