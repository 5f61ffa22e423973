WITH labels AS (
    SELECT DISTINCT GDENR AS nr, trim(GDENAME, ' ' || chr(9)) AS name
    FROM municipality_register
    WHERE GDENR IS NOT NULL
),
pop AS (
    SELECT DISTINCT Jahr, ID_Gemeinde, Einwohnerzahl
    FROM municipality_population
    WHERE Jahr IS NOT NULL AND ID_Gemeinde IS NOT NULL
),
enriched AS (
    SELECT c.*, p.Einwohnerzahl, l.name AS GDENAME,
           CASE WHEN c.N_Aufwand > 0 THEN 'SHDossier'
                WHEN c.N_Aufwand <= 0 THEN 'InkassoDossier' END AS case_type
    FROM case_records c
    JOIN labels l ON c.N_GemeindeNr = l.nr
    JOIN pop p ON p.Jahr = c.N_Jahr AND p.ID_Gemeinde = c.N_GemeindeNr
),
known AS (
    SELECT *, N_AzMonate IS NOT NULL AND N_Ertrag IS NOT NULL AS complete FROM enriched WHERE case_type = 'SHDossier'
),
levels AS (
    SELECT N_Jahr AS year, N_GemeindeNr AS nr, GDENAME AS name, * FROM known
    UNION ALL
    SELECT N_Jahr, NULL, 'Alle', * FROM known
),
sums AS (
    SELECT year, nr, name,
           count(*) FILTER (complete) AS persons,
           sum(N_AzMonate) FILTER (complete) AS months,
           sum(N_Aufwand - N_Ertrag) FILTER (complete) AS net,
           count(*) FILTER (NOT complete) AS missing
    FROM levels GROUP BY year, nr, name
),
pairs AS (
    SELECT b.year, b.nr, b.name, a.net AS net0, b.net AS net1, a.missing + b.missing AS missing,
           a.persons::DOUBLE AS p0, b.persons::DOUBLE AS p1,
           a.months::DOUBLE / a.persons AS m0, b.months::DOUBLE / b.persons AS m1,
           a.net::DOUBLE / nullif(a.months, 0) AS c0, b.net::DOUBLE / nullif(b.months, 0) AS c1
    FROM sums a JOIN sums b ON b.year = a.year + 1 AND b.nr IS NOT DISTINCT FROM a.nr AND b.name IS NOT DISTINCT FROM a.name
    WHERE a.persons > 0 AND b.persons > 0
)
-- for each factor, its change in the six orders in which the factors can switch
SELECT year, nr AS municipality_nr, name AS municipality,
       net0::DECIMAL(29, 2) AS previous, net1::DECIMAL(29, 2) AS Nettoaufwand, (net1 - net0)::DECIMAL(30, 2) AS change,
       CASE WHEN c0 IS NOT NULL AND c1 IS NOT NULL THEN
         ((p1*m0*c0 - p0*m0*c0)*2 + (p1*m1*c0 - p0*m1*c0) + (p1*m0*c1 - p0*m0*c1) + (p1*m1*c1 - p0*m1*c1)*2) / 6 END AS persons_effect,
       CASE WHEN c0 IS NOT NULL AND c1 IS NOT NULL THEN
         ((p0*m1*c0 - p0*m0*c0)*2 + (p1*m1*c0 - p1*m0*c0) + (p0*m1*c1 - p0*m0*c1) + (p1*m1*c1 - p1*m0*c1)*2) / 6 END AS months_effect,
       CASE WHEN c0 IS NOT NULL AND c1 IS NOT NULL THEN
         ((p0*m0*c1 - p0*m0*c0)*2 + (p1*m0*c1 - p1*m0*c0) + (p0*m1*c1 - p0*m1*c0) + (p1*m1*c1 - p1*m1*c0)*2) / 6 END AS cost_effect,
       missing AS missing_rows
FROM pairs
