SELECT seq, nullif(imo, 'Unknown') AS imo FROM normalised
