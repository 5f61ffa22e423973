WITH sizes AS (
    SELECT N_Jahr, N_DossierNr, count(*) AS persons
    FROM case_records WHERE N_Jahr IS NOT NULL AND N_DossierNr IS NOT NULL
    GROUP BY N_Jahr, N_DossierNr
)
SELECT N_Jahr, persons::BIGINT AS persons, count(*)::BIGINT AS dossiers
FROM sizes GROUP BY N_Jahr, persons
