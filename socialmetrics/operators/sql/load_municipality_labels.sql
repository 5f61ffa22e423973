SELECT GDENR AS N_GemeindeNr, trim(GDENAME, ' ' || chr(9)) AS GDENAME FROM municipality_register
