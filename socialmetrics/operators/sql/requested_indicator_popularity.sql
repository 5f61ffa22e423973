WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, lower(trim(dataset, ' ' || chr(9))) AS dataset,
           years, municipalities, case_types, indicators
    FROM view_requests
),
names AS (SELECT DISTINCT request_id, dataset, unnest(indicators) AS indicator FROM req
          WHERE dataset IN ('caseload', 'costs', 'components'))
SELECT dataset, indicator, count(*)::BIGINT AS requests
FROM names WHERE indicator IS NOT NULL GROUP BY dataset, indicator
