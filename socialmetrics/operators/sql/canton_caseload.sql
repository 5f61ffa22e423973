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
cantons AS (SELECT DISTINCT GDENR, GDEKT FROM municipality_register WHERE GDENR IS NOT NULL),
with_canton AS (SELECT e.*, c.GDEKT FROM enriched e JOIN cantons c ON e.N_GemeindeNr = c.GDENR)
SELECT N_Jahr AS year, GDEKT AS canton, case_type,
       (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
       count(*)::BIGINT AS Personen,
       (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS PUMt
FROM with_canton GROUP BY N_Jahr, GDEKT, case_type
