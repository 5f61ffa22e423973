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
ca_detail AS (
    SELECT N_Jahr AS year, N_GemeindeNr AS municipality_nr, GDENAME AS municipality, case_type,
           (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           count(*)::DOUBLE / nullif(max(Einwohnerzahl), 0)::DOUBLE AS Quote,
           (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS PUMt
    FROM enriched
    GROUP BY N_Jahr, N_GemeindeNr, GDENAME, case_type
),
ca_total AS (
    SELECT N_Jahr AS year, NULL::BIGINT AS municipality_nr, 'Alle' AS municipality, case_type,
           (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           count(*)::DOUBLE / nullif(CASE WHEN count(Einwohnerzahl) = count(*) THEN sum(Einwohnerzahl) END, 0)::DOUBLE AS Quote,
           (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS PUMt
    FROM enriched
    GROUP BY N_Jahr, case_type
),
ca_long AS (
    SELECT w.year, w.municipality_nr, w.municipality, w.case_type, v.name, v.value
    FROM (SELECT * FROM ca_detail UNION ALL SELECT * FROM ca_total) w,
         LATERAL (VALUES ('Dossier', w.Dossier::DOUBLE), ('Personen', w.Personen::DOUBLE),
                         ('Quote', w.Quote), ('Personen-Monate', w.PUMt::DOUBLE)) v(name, value)
),
co_sums AS (
    SELECT N_Jahr AS year, N_GemeindeNr AS municipality_nr, GDENAME AS municipality,
           (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS PUMt,
           CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END AS Aufwand,
           CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END AS Ertrag
    FROM enriched WHERE case_type = 'SHDossier'
    GROUP BY N_Jahr, N_GemeindeNr, GDENAME
    UNION ALL
    SELECT N_Jahr AS year, NULL::BIGINT AS municipality_nr, 'Alle' AS municipality,
           (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS PUMt,
           CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END AS Aufwand,
           CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END AS Ertrag
    FROM enriched WHERE case_type = 'SHDossier'
    GROUP BY N_Jahr
),
co_wide AS (
    SELECT year, municipality_nr, municipality, Dossier, Personen, PUMt,
           Aufwand::DECIMAL(28, 2) AS Aufwand,
           Ertrag::DECIMAL(28, 2) AS Ertrag,
           Ertrag::DOUBLE / nullif(Aufwand::DOUBLE, 0) AS Ertragsanteil,
           (Aufwand - Ertrag)::DECIMAL(29, 2) AS Nettoaufwand,
           (Aufwand - Ertrag)::DOUBLE / nullif(Personen, 0)::DOUBLE AS NettoaufwandpP,
           (Aufwand - Ertrag)::DOUBLE / nullif(PUMt, 0)::DOUBLE AS NettoaufwandpPm
    FROM co_sums
),
co_long AS (
    SELECT w.year, w.municipality_nr, w.municipality, v.name, v.value
    FROM co_wide w,
         LATERAL (VALUES ('Dossier', w.Dossier::DOUBLE),
                         ('Personen', w.Personen::DOUBLE),
                         ('PUMt', w.PUMt::DOUBLE),
                         ('Aufwand', w.Aufwand::DOUBLE),
                         ('Ertrag', w.Ertrag::DOUBLE),
                         ('Ertragsanteil', w.Ertragsanteil::DOUBLE),
                         ('Nettoaufwand', w.Nettoaufwand::DOUBLE),
                         ('NettoaufwandpP', w.NettoaufwandpP::DOUBLE),
                         ('NettoaufwandpPm', w.NettoaufwandpPm::DOUBLE)) v(name, value)
),
cs_wide AS (
    SELECT N_Jahr AS year, N_GemeindeNr AS municipality_nr, GDENAME AS municipality,
           (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS PUMt,
           (CASE WHEN count(Einwohnerzahl) = count(*) THEN sum(Einwohnerzahl) END)::BIGINT AS Einwohner,
           CASE WHEN count(N_TotalOU) = count(*) THEN sum(N_TotalOU) END AS TotalOrdUnterstAufw,
           CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END AS "TotalAufwand",
           CASE WHEN count(N_TotalGV) = count(*) THEN sum(N_TotalGV) END AS "TotalGrundversorgung",
           CASE WHEN count(N_GB) = count(*) THEN sum(N_GB) END AS "Grundbedarf",
           CASE WHEN count(N_Wohnkosten) = count(*) THEN sum(N_Wohnkosten) END AS "Wohnkosten",
           CASE WHEN count(N_Gesundheitskosten) = count(*) THEN sum(N_Gesundheitskosten) END AS "Gesundheitskosten",
           CASE WHEN count(N_KKPraemien) = count(*) THEN sum(N_KKPraemien) END AS "KKPrämien",
           CASE WHEN count(N_TotalSILZulagen) = count(*) THEN sum(N_TotalSILZulagen) END AS "TotalSILZulagen",
           CASE WHEN count(N_AHVMindestbeitraege) = count(*) THEN sum(N_AHVMindestbeitraege) END AS "AHVMindestbeiträge",
           CASE WHEN count(N_UebrigeSIL) = count(*) THEN sum(N_UebrigeSIL) END AS "ÜbrigeSIL",
           CASE WHEN count(N_IZU) = count(*) THEN sum(N_IZU) END AS "IZU",
           CASE WHEN count(N_EFB) = count(*) THEN sum(N_EFB) END AS "EFB",
           CASE WHEN count(N_TotalPlatz) = count(*) THEN sum(N_TotalPlatz) END AS "TotalPlatzierung",
           CASE WHEN count(N_TotalPlatzMKESB) = count(*) THEN sum(N_TotalPlatzMKESB) END AS "TotalPlatzMKESB",
           CASE WHEN count(N_NkMassnahmeMitKESB) = count(*) THEN sum(N_NkMassnahmeMitKESB) END AS "NkMassnahmeMitKESB",
           CASE WHEN count(N_UeberschussKESB) = count(*) THEN sum(N_UeberschussKESB) END AS "ÜberschussKESB",
           CASE WHEN count(N_TotalPlatzOKESB) = count(*) THEN sum(N_TotalPlatzOKESB) END AS "TotalPlatzOKESB",
           CASE WHEN count(N_MassnahmeOhneKESB) = count(*) THEN sum(N_MassnahmeOhneKESB) END AS "MassnahmeOhneKESB",
           CASE WHEN count(N_SchulkostenOhneKESB) = count(*) THEN sum(N_SchulkostenOhneKESB) END AS "SchulkostenOhneKESB",
           CASE WHEN count(N_NebenkostenOhneKESB) = count(*) THEN sum(N_NebenkostenOhneKESB) END AS "NebenkostenOhneKESB",
           CASE WHEN count(N_Ambulante) = count(*) THEN sum(N_Ambulante) END AS "Ambulante",
           CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END AS "TotalErtrag",
           CASE WHEN count(N_Erwerbseinkommen) = count(*) THEN sum(N_Erwerbseinkommen) END AS "Erwerbseinkommen",
           CASE WHEN count(N_TotalErsatzErt) = count(*) THEN sum(N_TotalErsatzErt) END AS "TotalErsatzeinkommen",
           CASE WHEN count(N_ALV) = count(*) THEN sum(N_ALV) END AS "ALV",
           CASE WHEN count(N_IV) = count(*) THEN sum(N_IV) END AS "IV",
           CASE WHEN count(N_EinkommenSozVersicherung) = count(*) THEN sum(N_EinkommenSozVersicherung) END AS "EinkommenSozVersicherung",
           CASE WHEN count(N_Familienzulagen) = count(*) THEN sum(N_Familienzulagen) END AS "Familienzulagen",
           CASE WHEN count(N_TotalPersErt) = count(*) THEN sum(N_TotalPersErt) END AS "TotalPersönlEinkommen",
           CASE WHEN count(N_Alimente) = count(*) THEN sum(N_Alimente) END AS "Alimente",
           CASE WHEN count(N_PersRE) = count(*) THEN sum(N_PersRE) END AS "PersRE",
           CASE WHEN count(N_UebrigeErtraege) = count(*) THEN sum(N_UebrigeErtraege) END AS "ÜbrigeErträge",
           CASE WHEN count(N_ErtragGesundheit) = count(*) THEN sum(N_ErtragGesundheit) END AS "ErtragGesundheit",
           CASE WHEN count(N_Heimatliche) = count(*) THEN sum(N_Heimatliche) END AS "Heimatliche",
           CASE WHEN count(N_ElternVerwandte) = count(*) THEN sum(N_ElternVerwandte) END AS "ElternVerwandte"
    FROM enriched WHERE case_type = 'SHDossier'
    GROUP BY N_Jahr, N_GemeindeNr, GDENAME
    UNION ALL
    SELECT N_Jahr AS year, NULL::BIGINT AS municipality_nr, 'Alle' AS municipality,
           (count(DISTINCT N_DossierNr) + max(CASE WHEN N_DossierNr IS NULL THEN 1 ELSE 0 END))::BIGINT AS Dossier,
           count(*)::BIGINT AS Personen,
           (CASE WHEN count(N_AzMonate) = count(*) THEN sum(N_AzMonate) END)::BIGINT AS PUMt,
           (CASE WHEN count(Einwohnerzahl) = count(*) THEN sum(Einwohnerzahl) END)::BIGINT AS Einwohner,
           CASE WHEN count(N_TotalOU) = count(*) THEN sum(N_TotalOU) END AS TotalOrdUnterstAufw,
           CASE WHEN count(N_Aufwand) = count(*) THEN sum(N_Aufwand) END AS "TotalAufwand",
           CASE WHEN count(N_TotalGV) = count(*) THEN sum(N_TotalGV) END AS "TotalGrundversorgung",
           CASE WHEN count(N_GB) = count(*) THEN sum(N_GB) END AS "Grundbedarf",
           CASE WHEN count(N_Wohnkosten) = count(*) THEN sum(N_Wohnkosten) END AS "Wohnkosten",
           CASE WHEN count(N_Gesundheitskosten) = count(*) THEN sum(N_Gesundheitskosten) END AS "Gesundheitskosten",
           CASE WHEN count(N_KKPraemien) = count(*) THEN sum(N_KKPraemien) END AS "KKPrämien",
           CASE WHEN count(N_TotalSILZulagen) = count(*) THEN sum(N_TotalSILZulagen) END AS "TotalSILZulagen",
           CASE WHEN count(N_AHVMindestbeitraege) = count(*) THEN sum(N_AHVMindestbeitraege) END AS "AHVMindestbeiträge",
           CASE WHEN count(N_UebrigeSIL) = count(*) THEN sum(N_UebrigeSIL) END AS "ÜbrigeSIL",
           CASE WHEN count(N_IZU) = count(*) THEN sum(N_IZU) END AS "IZU",
           CASE WHEN count(N_EFB) = count(*) THEN sum(N_EFB) END AS "EFB",
           CASE WHEN count(N_TotalPlatz) = count(*) THEN sum(N_TotalPlatz) END AS "TotalPlatzierung",
           CASE WHEN count(N_TotalPlatzMKESB) = count(*) THEN sum(N_TotalPlatzMKESB) END AS "TotalPlatzMKESB",
           CASE WHEN count(N_NkMassnahmeMitKESB) = count(*) THEN sum(N_NkMassnahmeMitKESB) END AS "NkMassnahmeMitKESB",
           CASE WHEN count(N_UeberschussKESB) = count(*) THEN sum(N_UeberschussKESB) END AS "ÜberschussKESB",
           CASE WHEN count(N_TotalPlatzOKESB) = count(*) THEN sum(N_TotalPlatzOKESB) END AS "TotalPlatzOKESB",
           CASE WHEN count(N_MassnahmeOhneKESB) = count(*) THEN sum(N_MassnahmeOhneKESB) END AS "MassnahmeOhneKESB",
           CASE WHEN count(N_SchulkostenOhneKESB) = count(*) THEN sum(N_SchulkostenOhneKESB) END AS "SchulkostenOhneKESB",
           CASE WHEN count(N_NebenkostenOhneKESB) = count(*) THEN sum(N_NebenkostenOhneKESB) END AS "NebenkostenOhneKESB",
           CASE WHEN count(N_Ambulante) = count(*) THEN sum(N_Ambulante) END AS "Ambulante",
           CASE WHEN count(N_Ertrag) = count(*) THEN sum(N_Ertrag) END AS "TotalErtrag",
           CASE WHEN count(N_Erwerbseinkommen) = count(*) THEN sum(N_Erwerbseinkommen) END AS "Erwerbseinkommen",
           CASE WHEN count(N_TotalErsatzErt) = count(*) THEN sum(N_TotalErsatzErt) END AS "TotalErsatzeinkommen",
           CASE WHEN count(N_ALV) = count(*) THEN sum(N_ALV) END AS "ALV",
           CASE WHEN count(N_IV) = count(*) THEN sum(N_IV) END AS "IV",
           CASE WHEN count(N_EinkommenSozVersicherung) = count(*) THEN sum(N_EinkommenSozVersicherung) END AS "EinkommenSozVersicherung",
           CASE WHEN count(N_Familienzulagen) = count(*) THEN sum(N_Familienzulagen) END AS "Familienzulagen",
           CASE WHEN count(N_TotalPersErt) = count(*) THEN sum(N_TotalPersErt) END AS "TotalPersönlEinkommen",
           CASE WHEN count(N_Alimente) = count(*) THEN sum(N_Alimente) END AS "Alimente",
           CASE WHEN count(N_PersRE) = count(*) THEN sum(N_PersRE) END AS "PersRE",
           CASE WHEN count(N_UebrigeErtraege) = count(*) THEN sum(N_UebrigeErtraege) END AS "ÜbrigeErträge",
           CASE WHEN count(N_ErtragGesundheit) = count(*) THEN sum(N_ErtragGesundheit) END AS "ErtragGesundheit",
           CASE WHEN count(N_Heimatliche) = count(*) THEN sum(N_Heimatliche) END AS "Heimatliche",
           CASE WHEN count(N_ElternVerwandte) = count(*) THEN sum(N_ElternVerwandte) END AS "ElternVerwandte"
    FROM enriched WHERE case_type = 'SHDossier'
    GROUP BY N_Jahr
),
cs_long AS (
    SELECT w.year, w.municipality_nr, w.municipality, w.Dossier, w.Personen, w.PUMt, w.Einwohner,
           w.TotalOrdUnterstAufw::DOUBLE AS TotalOrdUnterstAufw, v.name,
           v.value / nullif(w.TotalOrdUnterstAufw::DOUBLE, 0) AS value
    FROM cs_wide w, LATERAL (VALUES
                 ('TotalAufwand', w."TotalAufwand"::DOUBLE),
                 ('TotalGrundversorgung', w."TotalGrundversorgung"::DOUBLE),
                 ('Grundbedarf', w."Grundbedarf"::DOUBLE),
                 ('Wohnkosten', w."Wohnkosten"::DOUBLE),
                 ('Gesundheitskosten', w."Gesundheitskosten"::DOUBLE),
                 ('KKPrämien', w."KKPrämien"::DOUBLE),
                 ('TotalSILZulagen', w."TotalSILZulagen"::DOUBLE),
                 ('AHVMindestbeiträge', w."AHVMindestbeiträge"::DOUBLE),
                 ('ÜbrigeSIL', w."ÜbrigeSIL"::DOUBLE),
                 ('IZU', w."IZU"::DOUBLE),
                 ('EFB', w."EFB"::DOUBLE),
                 ('TotalPlatzierung', w."TotalPlatzierung"::DOUBLE),
                 ('TotalPlatzMKESB', w."TotalPlatzMKESB"::DOUBLE),
                 ('NkMassnahmeMitKESB', w."NkMassnahmeMitKESB"::DOUBLE),
                 ('ÜberschussKESB', w."ÜberschussKESB"::DOUBLE),
                 ('TotalPlatzOKESB', w."TotalPlatzOKESB"::DOUBLE),
                 ('MassnahmeOhneKESB', w."MassnahmeOhneKESB"::DOUBLE),
                 ('SchulkostenOhneKESB', w."SchulkostenOhneKESB"::DOUBLE),
                 ('NebenkostenOhneKESB', w."NebenkostenOhneKESB"::DOUBLE),
                 ('Ambulante', w."Ambulante"::DOUBLE),
                 ('TotalErtrag', w."TotalErtrag"::DOUBLE),
                 ('Erwerbseinkommen', w."Erwerbseinkommen"::DOUBLE),
                 ('TotalErsatzeinkommen', w."TotalErsatzeinkommen"::DOUBLE),
                 ('ALV', w."ALV"::DOUBLE),
                 ('IV', w."IV"::DOUBLE),
                 ('EinkommenSozVersicherung', w."EinkommenSozVersicherung"::DOUBLE),
                 ('Familienzulagen', w."Familienzulagen"::DOUBLE),
                 ('TotalPersönlEinkommen', w."TotalPersönlEinkommen"::DOUBLE),
                 ('Alimente', w."Alimente"::DOUBLE),
                 ('PersRE', w."PersRE"::DOUBLE),
                 ('ÜbrigeErträge', w."ÜbrigeErträge"::DOUBLE),
                 ('ErtragGesundheit', w."ErtragGesundheit"::DOUBLE),
                 ('Heimatliche', w."Heimatliche"::DOUBLE),
                 ('ElternVerwandte', w."ElternVerwandte"::DOUBLE)) v(name, value)
),
published AS (
    SELECT 'caseload' AS dataset, year, municipality_nr, municipality, case_type, name, value FROM ca_long
    UNION ALL
    SELECT 'costs', year, municipality_nr, municipality, NULL::VARCHAR, name, value FROM co_long
    UNION ALL
    SELECT 'components', year, municipality_nr, municipality, NULL::VARCHAR, name, value FROM cs_long
)
SELECT * FROM published
