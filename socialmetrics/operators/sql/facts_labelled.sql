WITH labels AS (
    SELECT DISTINCT GDENR AS nr, trim(GDENAME, ' ' || chr(9)) AS name
    FROM municipality_register
    WHERE GDENR IS NOT NULL
)
SELECT c.*, l.name AS GDENAME
FROM case_records c
JOIN labels l ON c.N_GemeindeNr = l.nr
