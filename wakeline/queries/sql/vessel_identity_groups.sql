WITH RECURSIVE claims AS (
    SELECT mmsi, 'imo' AS kind, imo AS identifier FROM clean WHERE is_known(imo)
    UNION SELECT mmsi, 'call_sign', call_sign FROM clean WHERE is_known(call_sign)
),
links AS (SELECT a.mmsi AS a, b.mmsi AS b FROM claims a JOIN claims b USING (kind, identifier)),
reached(mmsi, other) AS (
    SELECT DISTINCT mmsi, mmsi FROM clean
    UNION SELECT mmsi, b FROM reached JOIN links ON a = other
)
SELECT mmsi, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY mmsi
