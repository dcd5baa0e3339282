SELECT * FROM close_pairs
