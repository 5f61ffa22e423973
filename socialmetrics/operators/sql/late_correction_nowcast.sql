WITH input AS (SELECT N_Jahr AS y, exported_at FROM case_records WHERE N_Jahr IS NOT NULL),
bounds AS (SELECT min(y) AS f, max(y) AS l FROM input),
reached AS (
    SELECT years.y, j, count(input.y) AS n
    FROM (SELECT DISTINCT y FROM input) years
    CROSS JOIN bounds
    CROSS JOIN LATERAL (SELECT unnest(range(0, l - years.y + 1)) AS j)
    LEFT JOIN input ON input.y = years.y AND exported_at < make_timestamptz(years.y + 1 + j, 4, 1, 0, 0, 0, 'UTC')
    GROUP BY years.y, j
),
growth AS (
    SELECT a.j, CASE WHEN sum(a.n) = 0 THEN 1 ELSE sum(b.n)::DOUBLE / sum(a.n) END AS f
    FROM reached a JOIN reached b ON b.y = a.y AND b.j = a.j + 1
    GROUP BY a.j
),
latest AS (SELECT y, n, j FROM reached, bounds WHERE j = l - y),
estimates AS (
    SELECT y, n, n * coalesce((SELECT product(f) FROM growth WHERE growth.j >= latest.j), 1)::DOUBLE AS expected
    FROM latest
)
SELECT y::INT AS N_Jahr, n::BIGINT AS reported, expected, n / nullif(expected, 0) AS completeness
FROM estimates
