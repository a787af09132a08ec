SELECT id, country, country_short, false AS is_new FROM stored_mid
UNION ALL SELECT id, country, NULL, true FROM countries ANTI JOIN stored_mid USING (id)
