SELECT DISTINCT N_Jahr AS year
FROM case_records
WHERE N_Jahr IS NOT NULL
  AND N_GemeindeNr IN (SELECT GDENR FROM municipality_register WHERE GDENR IS NOT NULL)
ORDER BY year
