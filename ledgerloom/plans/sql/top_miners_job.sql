SELECT * FROM top_miners
