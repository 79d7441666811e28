"""Jobs over a folder of tables, each a function of ``(spark, folder)`` returning a DataFrame."""
