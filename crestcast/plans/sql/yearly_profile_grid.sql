-- uses: fill_daily_series
WITH periods AS (
    SELECT *, 'month' AS period_kind, month(obs_date) AS period_no FROM fill_daily_series
    UNION ALL
    SELECT *, 'weekday', isodow(obs_date) - 1 FROM fill_daily_series
)
SELECT series_id, year(obs_date)::INT AS year, period_kind, period_no::INT AS period_no,
       count(*) AS n_days,
       avg((peak_hour = 0)::INT) AS h00, avg((peak_hour = 1)::INT) AS h01,
       avg((peak_hour = 2)::INT) AS h02, avg((peak_hour = 3)::INT) AS h03,
       avg((peak_hour = 4)::INT) AS h04, avg((peak_hour = 5)::INT) AS h05,
       avg((peak_hour = 6)::INT) AS h06, avg((peak_hour = 7)::INT) AS h07,
       avg((peak_hour = 8)::INT) AS h08, avg((peak_hour = 9)::INT) AS h09,
       avg((peak_hour = 10)::INT) AS h10, avg((peak_hour = 11)::INT) AS h11,
       avg((peak_hour = 12)::INT) AS h12, avg((peak_hour = 13)::INT) AS h13,
       avg((peak_hour = 14)::INT) AS h14, avg((peak_hour = 15)::INT) AS h15,
       avg((peak_hour = 16)::INT) AS h16, avg((peak_hour = 17)::INT) AS h17,
       avg((peak_hour = 18)::INT) AS h18, avg((peak_hour = 19)::INT) AS h19,
       avg((peak_hour = 20)::INT) AS h20, avg((peak_hour = 21)::INT) AS h21,
       avg((peak_hour = 22)::INT) AS h22, avg((peak_hour = 23)::INT) AS h23
FROM periods GROUP BY ALL
