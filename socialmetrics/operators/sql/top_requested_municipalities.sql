WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, lower(trim(dataset, ' ' || chr(9))) AS dataset,
           years, municipalities, case_types, indicators
    FROM view_requests
),
names AS (SELECT DISTINCT request_id, unnest(municipalities) AS municipality FROM req),
counts AS (SELECT municipality, count(*) AS requests FROM names WHERE municipality IS NOT NULL GROUP BY municipality)
SELECT (row_number() OVER (ORDER BY requests DESC, municipality ASC))::INT AS rank, municipality, requests::BIGINT AS requests
FROM counts ORDER BY requests DESC, municipality ASC LIMIT 20
