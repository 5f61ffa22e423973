WITH labels AS (
    SELECT DISTINCT GDENR AS nr, trim(GDENAME, ' ' || chr(9)) AS name
    FROM municipality_register
    WHERE GDENR IS NOT NULL
)
SELECT DISTINCT l.nr AS municipality_nr, l.name AS municipality
FROM case_records c
JOIN labels l ON c.N_GemeindeNr = l.nr
UNION ALL
SELECT NULL::BIGINT AS municipality_nr, 'Alle' AS municipality
