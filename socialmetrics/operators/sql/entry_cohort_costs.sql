WITH records AS (
    SELECT *, N_Aufwand > 0 OR N_Aufwand IS NULL AS support
    FROM case_records WHERE N_DossierNr IS NOT NULL AND N_Jahr IS NOT NULL
),
entries AS (
    SELECT N_DossierNr, min(N_Jahr) AS entry_year FROM records WHERE support GROUP BY N_DossierNr
    HAVING min(N_Jahr) > (SELECT min(N_Jahr) FROM records)
),
entered AS (SELECT entry_year, count(*) AS entered FROM entries GROUP BY entry_year),
years AS (
    SELECT entry_year, N_Jahr AS year,
           count(DISTINCT N_DossierNr) FILTER (support) AS supported,
           coalesce(sum(N_Aufwand - N_Ertrag), 0) AS net,
           count(*) FILTER (N_Aufwand IS NULL OR N_Ertrag IS NULL) AS missing_rows
    FROM records JOIN entries USING (N_DossierNr) WHERE N_Jahr >= entry_year GROUP BY ALL
)
SELECT y.entry_year, y.year, e.entered, y.supported, y.net::DECIMAL(29, 2) AS net, y.missing_rows,
       (SELECT sum(z.net) FROM years z WHERE z.entry_year = y.entry_year AND z.year <= y.year)::DOUBLE / e.entered AS cumulative_per_dossier
FROM years y JOIN entered e USING (entry_year)
