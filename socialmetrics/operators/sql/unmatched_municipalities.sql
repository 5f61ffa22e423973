WITH known AS (SELECT DISTINCT GDENR AS nr FROM municipality_register WHERE GDENR IS NOT NULL),
pop_keys AS (
    SELECT DISTINCT Jahr, ID_Gemeinde FROM municipality_population
    WHERE Jahr IS NOT NULL AND ID_Gemeinde IS NOT NULL
),
flagged AS (
    SELECT c.*, k.nr IS NOT NULL AS is_known, p.Jahr IS NOT NULL AS has_pop
    FROM case_records c
    LEFT JOIN known k ON c.N_GemeindeNr = k.nr
    LEFT JOIN pop_keys p ON p.Jahr = c.N_Jahr AND p.ID_Gemeinde = c.N_GemeindeNr
)
SELECT N_Jahr, N_GemeindeNr,
       CASE WHEN NOT is_known THEN 'unknown_municipality' ELSE 'no_population' END AS reason,
       count(*)::BIGINT AS rows, count(DISTINCT N_DossierNr)::BIGINT AS dossiers
FROM flagged
WHERE N_Jahr IS NOT NULL AND N_GemeindeNr IS NOT NULL AND (NOT is_known OR NOT has_pop)
GROUP BY ALL
