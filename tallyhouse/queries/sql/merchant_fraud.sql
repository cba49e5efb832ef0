SELECT * EXCLUDE (place) FROM ranked_merchants WHERE place <= 20
