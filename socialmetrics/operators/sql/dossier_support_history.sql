WITH r AS (SELECT * FROM case_records WHERE N_DossierNr IS NOT NULL),
per_year AS (SELECT N_DossierNr, N_Jahr, count(*) AS n FROM r GROUP BY N_DossierNr, N_Jahr),
biggest AS (SELECT N_DossierNr, max(n) AS max_persons FROM per_year GROUP BY N_DossierNr),
agg AS (
    SELECT N_DossierNr, min(N_Jahr)::INT AS first_year, max(N_Jahr)::INT AS last_year,
           count(DISTINCT N_Jahr)::INT AS years, count(*)::BIGINT AS rows,
           (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS person_months,
           (CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END - CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END)::DECIMAL(29, 2) AS net,
           count(DISTINCT N_GemeindeNr)::INT AS municipalities
    FROM r GROUP BY N_DossierNr
)
SELECT a.N_DossierNr, a.first_year, a.last_year, a.years, b.max_persons::BIGINT AS max_persons, a.rows,
       a.person_months, a.net, a.municipalities
FROM agg a JOIN biggest b ON a.N_DossierNr = b.N_DossierNr
