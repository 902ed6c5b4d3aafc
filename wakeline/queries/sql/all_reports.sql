SELECT * FROM ais_reports UNION ALL SELECT * FROM ais_delivery
