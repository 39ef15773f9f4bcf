"""Ready-made jobs over the student and upload tables; each takes (spark, folder) and returns a DataFrame."""
