WITH known AS (SELECT DISTINCT GDENR AS nr FROM municipality_register WHERE GDENR IS NOT NULL),
pop_keys AS (
    SELECT DISTINCT Jahr, ID_Gemeinde FROM municipality_population
    WHERE Jahr IS NOT NULL AND ID_Gemeinde IS NOT NULL
),
flagged AS (
    SELECT c.*, k.nr IS NOT NULL AS is_known, p.Jahr IS NOT NULL AS has_pop
    FROM case_records c
    LEFT JOIN known k ON c.N_GemeindeNr = k.nr
    LEFT JOIN pop_keys p ON p.Jahr = c.N_Jahr AND p.ID_Gemeinde = c.N_GemeindeNr
),
counts AS (
    SELECT 'null_year' AS check_name, count(*) FILTER (WHERE N_Jahr IS NULL) AS n FROM flagged
    UNION ALL
    SELECT 'null_municipality' AS check_name, count(*) FILTER (WHERE N_GemeindeNr IS NULL) AS n FROM flagged
    UNION ALL
    SELECT 'null_dossier' AS check_name, count(*) FILTER (WHERE N_DossierNr IS NULL) AS n FROM flagged
    UNION ALL
    SELECT 'null_months' AS check_name, count(*) FILTER (WHERE N_AzMonate IS NULL) AS n FROM flagged
    UNION ALL
    SELECT 'months_out_of_range' AS check_name, count(*) FILTER (WHERE N_AzMonate < 0 OR N_AzMonate > 12) AS n FROM flagged
    UNION ALL
    SELECT 'null_expense' AS check_name, count(*) FILTER (WHERE N_Aufwand IS NULL) AS n FROM flagged
    UNION ALL
    SELECT 'nonpositive_expense' AS check_name, count(*) FILTER (WHERE N_Aufwand <= 0) AS n FROM flagged
    UNION ALL
    SELECT 'null_any_money' AS check_name, count(*) FILTER (WHERE N_Aufwand IS NULL OR N_Ertrag IS NULL OR N_TotalOU IS NULL OR N_TotalGV IS NULL OR N_GB IS NULL OR N_Wohnkosten IS NULL OR N_Gesundheitskosten IS NULL OR N_KKPraemien IS NULL OR N_TotalSILZulagen IS NULL OR N_AHVMindestbeitraege IS NULL OR N_UebrigeSIL IS NULL OR N_IZU IS NULL OR N_EFB IS NULL OR N_TotalPlatz IS NULL OR N_TotalPlatzMKESB IS NULL OR N_NkMassnahmeMitKESB IS NULL OR N_UeberschussKESB IS NULL OR N_TotalPlatzOKESB IS NULL OR N_MassnahmeOhneKESB IS NULL OR N_SchulkostenOhneKESB IS NULL OR N_NebenkostenOhneKESB IS NULL OR N_Ambulante IS NULL OR N_Erwerbseinkommen IS NULL OR N_TotalErsatzErt IS NULL OR N_ALV IS NULL OR N_IV IS NULL OR N_EinkommenSozVersicherung IS NULL OR N_Familienzulagen IS NULL OR N_TotalPersErt IS NULL OR N_Alimente IS NULL OR N_PersRE IS NULL OR N_UebrigeErtraege IS NULL OR N_ErtragGesundheit IS NULL OR N_Heimatliche IS NULL OR N_ElternVerwandte IS NULL) AS n FROM flagged
    UNION ALL
    SELECT 'unknown_municipality' AS check_name, count(*) FILTER (WHERE N_GemeindeNr IS NOT NULL AND NOT is_known) AS n FROM flagged
    UNION ALL
    SELECT 'no_population' AS check_name, count(*) FILTER (WHERE N_Jahr IS NOT NULL AND N_GemeindeNr IS NOT NULL AND is_known AND NOT has_pop) AS n FROM flagged
    UNION ALL
    SELECT 'repeated_row', (SELECT count(*) FROM case_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_records))
),
total AS (SELECT count(*) AS n FROM case_records)
SELECT c.check_name AS "check", c.n::BIGINT AS rows, c.n::DOUBLE / nullif(t.n, 0)::DOUBLE AS share
FROM counts c, total t
