SELECT * FROM first_attributes ANTI JOIN stored_vessel USING (mmsi)
