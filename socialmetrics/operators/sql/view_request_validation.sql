WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, lower(trim(dataset, ' ' || chr(9))) AS dataset,
           years, municipalities, case_types, indicators
    FROM view_requests
),
labels AS (
    SELECT DISTINCT GDENR AS nr, trim(GDENAME, ' ' || chr(9)) AS name
    FROM municipality_register
    WHERE GDENR IS NOT NULL
),
known_years AS (
    SELECT DISTINCT c.N_Jahr AS v
    FROM case_records c JOIN labels l ON c.N_GemeindeNr = l.nr
    WHERE c.N_Jahr IS NOT NULL
),
known_municipalities AS (
    SELECT DISTINCT l.name AS v FROM case_records c JOIN labels l ON c.N_GemeindeNr = l.nr
    UNION
    SELECT 'Alle'
),
known_indicators(dataset, v) AS (
    VALUES
        ('caseload', 'Dossier'),
        ('caseload', 'Personen'),
        ('caseload', 'Quote'),
        ('caseload', 'Personen-Monate'),
        ('costs', 'Dossier'),
        ('costs', 'Personen'),
        ('costs', 'PUMt'),
        ('costs', 'Aufwand'),
        ('costs', 'Ertrag'),
        ('costs', 'Ertragsanteil'),
        ('costs', 'Nettoaufwand'),
        ('costs', 'NettoaufwandpP'),
        ('costs', 'NettoaufwandpPm'),
        ('components', 'TotalAufwand'),
        ('components', 'TotalGrundversorgung'),
        ('components', 'Grundbedarf'),
        ('components', 'Wohnkosten'),
        ('components', 'Gesundheitskosten'),
        ('components', 'KKPrämien'),
        ('components', 'TotalSILZulagen'),
        ('components', 'AHVMindestbeiträge'),
        ('components', 'ÜbrigeSIL'),
        ('components', 'IZU'),
        ('components', 'EFB'),
        ('components', 'TotalPlatzierung'),
        ('components', 'TotalPlatzMKESB'),
        ('components', 'NkMassnahmeMitKESB'),
        ('components', 'ÜberschussKESB'),
        ('components', 'TotalPlatzOKESB'),
        ('components', 'MassnahmeOhneKESB'),
        ('components', 'SchulkostenOhneKESB'),
        ('components', 'NebenkostenOhneKESB'),
        ('components', 'Ambulante'),
        ('components', 'TotalErtrag'),
        ('components', 'Erwerbseinkommen'),
        ('components', 'TotalErsatzeinkommen'),
        ('components', 'ALV'),
        ('components', 'IV'),
        ('components', 'EinkommenSozVersicherung'),
        ('components', 'Familienzulagen'),
        ('components', 'TotalPersönlEinkommen'),
        ('components', 'Alimente'),
        ('components', 'PersRE'),
        ('components', 'ÜbrigeErträge'),
        ('components', 'ErtragGesundheit'),
        ('components', 'Heimatliche'),
        ('components', 'ElternVerwandte')
),
year_values AS (SELECT request_id, unnest(years) AS v FROM req),
unknown_years AS (
    SELECT request_id, list_sort(list(DISTINCT v)) AS vs FROM year_values
    WHERE v IS NOT NULL AND v NOT IN (SELECT v FROM known_years)
    GROUP BY request_id
),
municipality_values AS (SELECT request_id, unnest(municipalities) AS v FROM req),
unknown_municipalities AS (
    SELECT request_id, list_sort(list(DISTINCT v)) AS vs FROM municipality_values
    WHERE v IS NOT NULL AND v NOT IN (SELECT v FROM known_municipalities)
    GROUP BY request_id
),
indicator_values AS (SELECT request_id, dataset, unnest(indicators) AS v FROM req),
unknown_indicators AS (
    SELECT i.request_id, list_sort(list(DISTINCT i.v)) AS vs FROM indicator_values i
    WHERE i.v IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM known_indicators k WHERE k.dataset = i.dataset AND k.v = i.v)
    GROUP BY i.request_id
),
checked AS (
    SELECT r.request_id,
           coalesce(r.dataset NOT IN ('caseload', 'costs', 'components'), true) AS unknown_dataset,
           coalesce(y.vs, []::INTEGER[]) AS unknown_years,
           coalesce(m.vs, []::VARCHAR[]) AS unknown_municipalities,
           list_sort(list_distinct(list_filter(coalesce(r.case_types, []::VARCHAR[]),
                     lambda x: x IS NOT NULL AND x NOT IN ('SHDossier', 'InkassoDossier')))) AS unknown_case_types,
           coalesce(i.vs, []::VARCHAR[]) AS unknown_indicators
    FROM req r
    LEFT JOIN unknown_years y ON y.request_id = r.request_id
    LEFT JOIN unknown_municipalities m ON m.request_id = r.request_id
    LEFT JOIN unknown_indicators i ON i.request_id = r.request_id
)
SELECT * FROM checked
WHERE unknown_dataset OR len(unknown_years) > 0 OR len(unknown_municipalities) > 0
   OR len(unknown_case_types) > 0 OR len(unknown_indicators) > 0
