SELECT min(seq) AS seq, * EXCLUDE (seq) FROM normalised GROUP BY ALL
