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
collection AS (SELECT * FROM enriched WHERE case_type = 'InkassoDossier')
SELECT N_Jahr AS year, N_GemeindeNr AS municipality_nr, GDENAME AS municipality,
       (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           (CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END)::DECIMAL(28, 2) AS Ertrag,
           (CASE WHEN count(N_PersRE) = count(*) THEN sum(N_PersRE) END)::DECIMAL(28, 2) AS PersRE,
           (CASE WHEN count(N_Alimente) = count(*) THEN sum(N_Alimente) END)::DECIMAL(28, 2) AS Alimente,
           (CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END)::DECIMAL(28, 2) AS Aufwand
FROM collection GROUP BY N_Jahr, N_GemeindeNr, GDENAME
UNION ALL
SELECT N_Jahr AS year, NULL::BIGINT AS municipality_nr, 'Alle' AS municipality,
       (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           (CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END)::DECIMAL(28, 2) AS Ertrag,
           (CASE WHEN count(N_PersRE) = count(*) THEN sum(N_PersRE) END)::DECIMAL(28, 2) AS PersRE,
           (CASE WHEN count(N_Alimente) = count(*) THEN sum(N_Alimente) END)::DECIMAL(28, 2) AS Alimente,
           (CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END)::DECIMAL(28, 2) AS Aufwand
FROM collection GROUP BY N_Jahr
