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
)
SELECT * FROM (
    SELECT N_Jahr, N_GemeindeNr, N_DossierNr, N_AzMonate, N_Aufwand, N_Ertrag, N_TotalOU, N_TotalGV, N_GB, N_Wohnkosten, N_Gesundheitskosten, N_KKPraemien, N_TotalSILZulagen, N_AHVMindestbeitraege, N_UebrigeSIL, N_IZU, N_EFB, N_TotalPlatz, N_TotalPlatzMKESB, N_NkMassnahmeMitKESB, N_UeberschussKESB, N_TotalPlatzOKESB, N_MassnahmeOhneKESB, N_SchulkostenOhneKESB, N_NebenkostenOhneKESB, N_Ambulante, N_Erwerbseinkommen, N_TotalErsatzErt, N_ALV, N_IV, N_EinkommenSozVersicherung, N_Familienzulagen, N_TotalPersErt, N_Alimente, N_PersRE, N_UebrigeErtraege, N_ErtragGesundheit, N_Heimatliche, N_ElternVerwandte, exported_at,
           CASE WHEN N_Jahr IS NULL THEN 'null_year'
                WHEN N_GemeindeNr IS NULL THEN 'null_municipality'
                WHEN NOT is_known THEN 'unknown_municipality'
                WHEN NOT has_pop THEN 'no_population' END AS reason
    FROM flagged
) WHERE reason IS NOT NULL
