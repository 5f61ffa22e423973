SELECT N_Jahr, N_GemeindeNr, N_DossierNr, N_Aufwand,
       CASE WHEN N_Aufwand > 0 THEN 'SHDossier'
            WHEN N_Aufwand <= 0 THEN 'InkassoDossier' END AS case_type
FROM case_records
