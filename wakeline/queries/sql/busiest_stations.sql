SELECT batch_id, mmsi, (sum(count(*)) OVER (PARTITION BY batch_id))::BIGINT AS batch_rows,
       count(*) AS reports
FROM ais_reports WHERE mmsi IS NOT NULL GROUP BY batch_id, mmsi
QUALIFY 200 * reports > batch_rows
