SELECT N_Jahr, N_GemeindeNr, N_DossierNr, N_AzMonate, N_Aufwand, N_Ertrag, N_TotalOU, N_TotalGV, N_GB, N_Wohnkosten, N_Gesundheitskosten, N_KKPraemien, N_TotalSILZulagen, N_AHVMindestbeitraege, N_UebrigeSIL, N_IZU, N_EFB, N_TotalPlatz, N_TotalPlatzMKESB, N_NkMassnahmeMitKESB, N_UeberschussKESB, N_TotalPlatzOKESB, N_MassnahmeOhneKESB, N_SchulkostenOhneKESB, N_NebenkostenOhneKESB, N_Ambulante, N_Erwerbseinkommen, N_TotalErsatzErt, N_ALV, N_IV, N_EinkommenSozVersicherung, N_Familienzulagen, N_TotalPersErt, N_Alimente, N_PersRE, N_UebrigeErtraege, N_ErtragGesundheit, N_Heimatliche, N_ElternVerwandte, exported_at, count(*)::BIGINT AS copies
FROM case_records
GROUP BY ALL
HAVING count(*) > 1
