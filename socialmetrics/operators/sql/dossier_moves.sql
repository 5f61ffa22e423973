WITH m AS (
    SELECT N_DossierNr, N_Jahr, min(N_GemeindeNr) AS municipality
    FROM case_records
    WHERE N_DossierNr IS NOT NULL AND N_Jahr IS NOT NULL AND N_GemeindeNr IS NOT NULL
    GROUP BY N_DossierNr, N_Jahr
    HAVING count(DISTINCT N_GemeindeNr) = 1
)
SELECT a.N_Jahr::INT AS year, a.municipality AS from_municipality, b.municipality AS to_municipality,
       count(*)::BIGINT AS dossiers
FROM m a JOIN m b ON a.N_DossierNr = b.N_DossierNr AND b.N_Jahr = a.N_Jahr + 1
WHERE a.municipality <> b.municipality
GROUP BY a.N_Jahr, a.municipality, b.municipality
