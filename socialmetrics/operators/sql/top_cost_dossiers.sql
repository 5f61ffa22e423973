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
per_dossier AS (
    SELECT N_Jahr AS year, N_DossierNr,
           CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END - CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END AS net,
           list_sort(list(DISTINCT N_GemeindeNr)) AS municipalities
    FROM enriched
    WHERE case_type = 'SHDossier' AND N_DossierNr IS NOT NULL
    GROUP BY N_Jahr, N_DossierNr
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY net DESC, N_DossierNr ASC) AS rk
    FROM per_dossier WHERE net IS NOT NULL
)
SELECT year, rk::INT AS rank, N_DossierNr, net::DECIMAL(29, 2) AS net, municipalities
FROM ranked WHERE rk <= 100
