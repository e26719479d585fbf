SELECT idbarco, count(*) AS calls, min(called) AS first_call, max(called) AS last_call,
       median(gap::DOUBLE) AS median_gap_days, max(gap)::INTEGER AS max_gap_days,
       (max(max(called)) OVER () - max(called))::INTEGER AS days_absent
FROM (
    SELECT *, called - lag(called) OVER (PARTITION BY idbarco ORDER BY called) AS gap
    FROM (
        SELECT DISTINCT d_barco_idbarco AS idbarco, datacompleta AS called
        FROM f_viagem JOIN d_tempo ON d_tempo_chegada = idtempo
    )
)
GROUP BY idbarco
