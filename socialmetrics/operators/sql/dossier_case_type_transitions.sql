WITH r AS (SELECT * FROM case_records WHERE N_DossierNr IS NOT NULL AND N_Jahr IS NOT NULL),
t AS (
    SELECT N_DossierNr, N_Jahr,
           CASE WHEN bool_or(N_Aufwand > 0) THEN 'SHDossier'
                WHEN bool_or(N_Aufwand <= 0) THEN 'InkassoDossier'
                ELSE 'unknown' END AS type
    FROM r GROUP BY N_DossierNr, N_Jahr
),
bounds AS (SELECT min(N_Jahr) AS lo, max(N_Jahr) AS hi FROM r),
pairs AS (
    SELECT coalesce(a.N_Jahr, b.N_Jahr - 1) AS Y,
           coalesce(a.type, 'entry') AS from_type, coalesce(b.type, 'exit') AS to_type
    FROM t a FULL OUTER JOIN t b ON a.N_DossierNr = b.N_DossierNr AND b.N_Jahr = a.N_Jahr + 1
)
SELECT Y::INT AS year, from_type, to_type, count(*)::BIGINT AS dossiers
FROM pairs, bounds
WHERE Y BETWEEN bounds.lo AND bounds.hi - 1
GROUP BY Y, from_type, to_type
