SELECT nfc_normalize(trim(GDENAME, ' ' || chr(9))) AS name,
       list_sort(list(DISTINCT GDENR)) AS numbers,
       count(DISTINCT GDENR)::INT AS n
FROM municipality_register
WHERE GDENR IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT GDENR) >= 2
