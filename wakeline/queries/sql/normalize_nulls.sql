SELECT * FROM normalised
