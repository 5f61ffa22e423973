WITH lags AS (
    SELECT N_Jahr,
           epoch_us(exported_at) - epoch_us(make_timestamp(N_Jahr + 1, 1, 1, 0, 0, 0.0)) AS lag
    FROM case_records WHERE N_Jahr IS NOT NULL
)
SELECT N_Jahr, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS early_rows,
       count(*) FILTER (WHERE lag > 90 * 86400000000)::BIGINT AS late_rows,
       floor(max(lag) / 86400000000.0)::BIGINT AS max_lag_days
FROM lags GROUP BY N_Jahr
