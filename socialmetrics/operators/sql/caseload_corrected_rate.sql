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
ca_detail AS (
    SELECT N_Jahr AS year, N_GemeindeNr AS municipality_nr, GDENAME AS municipality, case_type,
           (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           count(*)::DOUBLE / nullif(max(Einwohnerzahl), 0)::DOUBLE AS Quote,
           (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS PUMt
    FROM enriched
    GROUP BY N_Jahr, N_GemeindeNr, GDENAME, case_type
),
ca_total AS (
    SELECT N_Jahr AS year, NULL::BIGINT AS municipality_nr, 'Alle' AS municipality, case_type,
           (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           count(*)::DOUBLE / nullif(CASE WHEN count(Einwohnerzahl) = count(*) THEN sum(Einwohnerzahl) END, 0)::DOUBLE AS Quote,
           (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS PUMt
    FROM enriched
    GROUP BY N_Jahr, case_type
),
ca_long AS (
    SELECT w.year, w.municipality_nr, w.municipality, w.case_type, v.name, v.value
    FROM (SELECT * FROM ca_detail UNION ALL SELECT * FROM ca_total) w,
         LATERAL (VALUES ('Dossier', w.Dossier::DOUBLE), ('Personen', w.Personen::DOUBLE),
                         ('Quote', w.Quote), ('Personen-Monate', w.PUMt::DOUBLE)) v(name, value)
),
persons AS (
    SELECT N_Jahr AS year, case_type, count(*) AS Personen FROM enriched GROUP BY N_Jahr, case_type
),
per_municipality AS (
    SELECT N_Jahr, N_GemeindeNr, max(Einwohnerzahl) AS pop FROM enriched GROUP BY N_Jahr, N_GemeindeNr
),
per_year AS (
    SELECT N_Jahr AS year, CASE WHEN count(pop) = count(*) THEN sum(pop) END AS population
    FROM per_municipality GROUP BY N_Jahr
),
corrected AS (
    SELECT p.year, p.case_type, p.Personen::DOUBLE / nullif(y.population::DOUBLE, 0) AS rate
    FROM persons p JOIN per_year y ON p.year = y.year
),
fixed AS (
    SELECT t.year, t.municipality_nr, t.municipality, t.case_type, t.Dossier, t.Personen,
           c.rate AS Quote, t.PUMt
    FROM ca_total t
    LEFT JOIN corrected c ON c.year = t.year AND c.case_type IS NOT DISTINCT FROM t.case_type
)
SELECT w.year, w.municipality_nr, w.municipality, w.case_type, v.name, v.value
FROM (SELECT * FROM ca_detail UNION ALL SELECT * FROM fixed) w,
     LATERAL (VALUES ('Dossier', w.Dossier::DOUBLE), ('Personen', w.Personen::DOUBLE),
                     ('Quote', w.Quote), ('Personen-Monate', w.PUMt::DOUBLE)) v(name, value)
