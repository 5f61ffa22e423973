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
social AS (SELECT * FROM enriched WHERE case_type = 'SHDossier'),
detail AS (
    SELECT N_Jahr AS year, N_GemeindeNr AS municipality_nr, GDENAME AS municipality,
           CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END - CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END AS Nettoaufwand,
           max(Einwohnerzahl) AS population
    FROM social GROUP BY N_Jahr, N_GemeindeNr, GDENAME
),
total AS (
    SELECT s.N_Jahr AS year, NULL::BIGINT AS municipality_nr, 'Alle' AS municipality,
           CASE WHEN count(s.N_Aufwand) = count(*) THEN sum(s.N_Aufwand) END - CASE WHEN count(s.N_Ertrag) = count(*) THEN sum(s.N_Ertrag) END AS Nettoaufwand,
           (SELECT CASE WHEN count(d.population) = count(*) THEN sum(d.population) END
            FROM detail d WHERE d.year = s.N_Jahr) AS population
    FROM social s GROUP BY s.N_Jahr
)
SELECT year, municipality_nr, municipality, Nettoaufwand::DECIMAL(29, 2) AS Nettoaufwand,
       population::BIGINT AS population,
       Nettoaufwand::DOUBLE / nullif(population::DOUBLE, 0) AS per_inhabitant
FROM (SELECT * FROM detail UNION ALL SELECT * FROM total)
