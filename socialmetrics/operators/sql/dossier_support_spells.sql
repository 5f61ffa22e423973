WITH y AS (
    SELECT N_DossierNr, N_Jahr, count(*) AS n
    FROM case_records WHERE N_DossierNr IS NOT NULL AND N_Jahr IS NOT NULL
    GROUP BY N_DossierNr, N_Jahr
),
g AS (SELECT *, N_Jahr - row_number() OVER (PARTITION BY N_DossierNr ORDER BY N_Jahr) AS island FROM y),
s AS (
    SELECT N_DossierNr, min(N_Jahr) AS s0, max(N_Jahr) AS s1, sum(n) AS rows
    FROM g GROUP BY N_DossierNr, island
)
SELECT N_DossierNr, (row_number() OVER (PARTITION BY N_DossierNr ORDER BY s0))::INT AS spell_no,
       s0::INT AS spell_start, s1::INT AS spell_end, (s1 - s0 + 1)::INT AS years, rows::BIGINT AS rows
FROM s
