WITH years AS (
    SELECT DISTINCT c.N_Jahr
    FROM case_records c
    WHERE c.N_GemeindeNr IN (SELECT GDENR FROM municipality_register WHERE GDENR IS NOT NULL)
)
SELECT ID_Gemeinde, Einwohnerzahl, Jahr
FROM municipality_population
WHERE Jahr IN (SELECT N_Jahr FROM years WHERE N_Jahr IS NOT NULL)
