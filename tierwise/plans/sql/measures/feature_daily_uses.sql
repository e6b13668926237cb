SELECT feature, event_date, count(*) AS daily_uses FROM uses GROUP BY ALL
