SELECT feature, event_date + ahead::INT AS window_end_date, count(*) AS window_uses,
       round(100 * count(*) / 7) / 100 AS avg_daily_uses
FROM uses, range(7) days (ahead) GROUP BY ALL
