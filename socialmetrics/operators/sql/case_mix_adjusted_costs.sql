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
    SELECT *, N_Aufwand - N_Ertrag AS net,
           count(*) OVER (PARTITION BY N_Jahr, N_GemeindeNr, N_DossierNr) AS size
    FROM enriched
    WHERE case_type = 'SHDossier' AND N_DossierNr IS NOT NULL AND N_AzMonate IS NOT NULL AND N_Ertrag IS NOT NULL
),
means AS (
    SELECT N_Jahr, size, N_AzMonate, sum(net)::DOUBLE / count(*) AS mean FROM persons GROUP BY ALL
),
found AS (
    SELECT p.N_Jahr AS year, p.N_GemeindeNr AS municipality_nr, p.GDENAME AS municipality,
           count(*) AS Personen, sum(p.net)::DECIMAL(29, 2) AS Nettoaufwand, sum(m.mean) AS expected
    FROM persons p JOIN means m USING (N_Jahr, size, N_AzMonate) GROUP BY ALL
)
SELECT *, CASE WHEN expected > 0 THEN Nettoaufwand::DOUBLE / expected END AS ratio FROM found
