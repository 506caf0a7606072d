SELECT * FROM daily_dataset LEFT JOIN soil_cache_upsert USING (state, date)
