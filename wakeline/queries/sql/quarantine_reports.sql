SELECT seq, batch_id, mmsi,
       CASE WHEN latitude IS NULL THEN 'no_latitude'
            WHEN latitude > 90 THEN 'latitude_above_90'
            WHEN mmsi IS NULL THEN 'no_mmsi'
            WHEN report_time IS NULL THEN 'no_time'
            WHEN parsed_time IS NULL THEN 'bad_time'
            WHEN eta IS NOT NULL AND parsed_eta IS NULL THEN 'bad_eta'
            ELSE 'duplicate' END AS reason,
       kept_seq
FROM reports ANTI JOIN clean USING (seq)
LEFT JOIN (SELECT unnest(copies) AS seq, list_min(copies) AS kept_seq
           FROM (SELECT list(seq) AS copies, * EXCLUDE (seq) FROM valid GROUP BY ALL)) USING (seq)
