SELECT N_Jahr, count(*)::BIGINT AS rows FROM case_records GROUP BY N_Jahr
