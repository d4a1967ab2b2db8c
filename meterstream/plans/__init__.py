"""Ready-made jobs taking (spark, data folder), and the SQL stating their results."""
