WITH input AS (
    SELECT DISTINCT N_GemeindeNr AS nr, N_DossierNr AS dossier, N_Jahr AS y
    FROM case_records
    WHERE N_DossierNr IS NOT NULL AND N_GemeindeNr IS NOT NULL AND N_Jahr IS NOT NULL
      AND (N_Aufwand > 0 OR N_Aufwand IS NULL)
),
bounds AS (SELECT min(y) AS f, max(y) AS l FROM input),
supported AS (SELECT * FROM input UNION ALL SELECT DISTINCT NULL, dossier, y FROM input),
first_years AS (
    SELECT * FROM supported s
    WHERE NOT EXISTS (SELECT 1 FROM supported b
                      WHERE b.dossier = s.dossier AND b.nr IS NOT DISTINCT FROM s.nr AND b.y = s.y - 1)
),
last_years AS (
    SELECT * FROM supported s
    WHERE NOT EXISTS (SELECT 1 FROM supported b
                      WHERE b.dossier = s.dossier AND b.nr IS NOT DISTINCT FROM s.nr AND b.y = s.y + 1)
),
spells AS (
    SELECT a.nr, a.y AS start, min(b.y) AS last
    FROM first_years a
    JOIN last_years b ON b.dossier = a.dossier AND b.nr IS NOT DISTINCT FROM a.nr AND b.y >= a.y
    GROUP BY a.nr, a.dossier, a.y
),
counted AS (
    SELECT nr, last - start + 1 AS length, last = l AS running FROM spells, bounds WHERE start > f
),
at_risk AS (
    SELECT nr, d,
           count(*) FILTER (length > d OR (length = d AND NOT running)) AS at_risk,
           count(*) FILTER (length = d AND NOT running) AS ended
    FROM counted, (SELECT unnest(range(1, 200)) AS d)
    WHERE length >= d
    GROUP BY nr, d
)
SELECT nr AS municipality_nr, d::INT AS years, at_risk::BIGINT, ended::BIGINT,
       product(1 - ended / at_risk::DOUBLE) OVER (PARTITION BY nr ORDER BY d) AS survival
FROM at_risk WHERE at_risk > 0
