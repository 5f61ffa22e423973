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
requests AS (
    SELECT DISTINCT request_id, lower(trim(dataset, ' ' || chr(9))) AS dataset, years, municipalities, case_types FROM view_requests
),
chosen AS (SELECT * FROM requests WHERE dataset IN ('caseload', 'costs', 'components')),
present AS (SELECT DISTINCT N_Jahr, GDENAME, case_type, coalesce(N_DossierNr::VARCHAR, 'none') AS dossier FROM enriched)
SELECT r.request_id, r.dataset, count(DISTINCT p.dossier) AS dossiers
FROM chosen r LEFT JOIN present p
  ON (r.years IS NULL OR list_contains(r.years, p.N_Jahr))
 AND (r.municipalities IS NULL OR list_contains(r.municipalities, 'Alle') OR list_contains(r.municipalities, p.GDENAME))
 AND CASE WHEN r.dataset <> 'caseload' THEN p.case_type = 'SHDossier'
          ELSE r.case_types IS NULL OR coalesce(list_contains(r.case_types, p.case_type), FALSE) END
GROUP BY r.request_id, r.dataset
