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
co_sums AS (
    SELECT N_Jahr AS year, N_GemeindeNr AS municipality_nr, GDENAME AS municipality,
           (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS PUMt,
           CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END AS Aufwand,
           CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END AS Ertrag
    FROM enriched WHERE case_type = 'SHDossier'
    GROUP BY N_Jahr, N_GemeindeNr, GDENAME
    UNION ALL
    SELECT N_Jahr AS year, NULL::BIGINT AS municipality_nr, 'Alle' AS municipality,
           (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS PUMt,
           CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END AS Aufwand,
           CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END AS Ertrag
    FROM enriched WHERE case_type = 'SHDossier'
    GROUP BY N_Jahr
),
co_wide AS (
    SELECT year, municipality_nr, municipality, Dossier, Personen, PUMt,
           Aufwand::DECIMAL(28, 2) AS Aufwand,
           Ertrag::DECIMAL(28, 2) AS Ertrag,
           Ertrag::DOUBLE / nullif(Aufwand::DOUBLE, 0) AS Ertragsanteil,
           (Aufwand - Ertrag)::DECIMAL(29, 2) AS Nettoaufwand,
           (Aufwand - Ertrag)::DOUBLE / nullif(Personen, 0)::DOUBLE AS NettoaufwandpP,
           (Aufwand - Ertrag)::DOUBLE / nullif(PUMt, 0)::DOUBLE AS NettoaufwandpPm
    FROM co_sums
),
co_long AS (
    SELECT w.year, w.municipality_nr, w.municipality, v.name, v.value
    FROM co_wide w,
         LATERAL (VALUES ('Dossier', w.Dossier::DOUBLE),
                         ('Personen', w.Personen::DOUBLE),
                         ('PUMt', w.PUMt::DOUBLE),
                         ('Aufwand', w.Aufwand::DOUBLE),
                         ('Ertrag', w.Ertrag::DOUBLE),
                         ('Ertragsanteil', w.Ertragsanteil::DOUBLE),
                         ('Nettoaufwand', w.Nettoaufwand::DOUBLE),
                         ('NettoaufwandpP', w.NettoaufwandpP::DOUBLE),
                         ('NettoaufwandpPm', w.NettoaufwandpPm::DOUBLE)) v(name, value)
)
SELECT * FROM co_long
