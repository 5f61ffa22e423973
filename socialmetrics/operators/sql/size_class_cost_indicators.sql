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
per_municipality AS (
    SELECT N_Jahr, N_GemeindeNr, count(*) AS n,
           CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END AS a, CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END AS e, max(Einwohnerzahl) AS pop
    FROM enriched WHERE case_type = 'SHDossier' AND Einwohnerzahl IS NOT NULL
    GROUP BY N_Jahr, N_GemeindeNr
),
classed AS (
    SELECT *, (1 + (pop >= 1000)::INT + (pop >= 5000)::INT + (pop >= 20000)::INT + (pop >= 100000)::INT) AS size_class
    FROM per_municipality
),
agg AS (
    SELECT N_Jahr AS year, size_class, count(*)::BIGINT AS municipalities, sum(n)::BIGINT AS Personen,
           (CASE WHEN count(a) = count(*) AND count(e) = count(*) THEN sum(a) - sum(e) END)::DECIMAL(29, 2) AS Nettoaufwand,
           sum(pop)::BIGINT AS population
    FROM classed GROUP BY N_Jahr, size_class
)
SELECT year, size_class, municipalities, Personen, Nettoaufwand,
       Nettoaufwand::DOUBLE / nullif(Personen, 0)::DOUBLE AS NettoaufwandpP, population,
       Personen::DOUBLE / nullif(population, 0)::DOUBLE AS rate
FROM agg
