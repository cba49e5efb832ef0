SELECT * FROM segment_sizes
