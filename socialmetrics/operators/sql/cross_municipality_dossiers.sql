SELECT N_Jahr, N_DossierNr, list_sort(list(DISTINCT N_GemeindeNr)) AS municipalities,
       count(*)::BIGINT AS rows
FROM case_records
WHERE N_Jahr IS NOT NULL AND N_DossierNr IS NOT NULL AND N_GemeindeNr IS NOT NULL
GROUP BY N_Jahr, N_DossierNr
HAVING count(DISTINCT N_GemeindeNr) >= 2
