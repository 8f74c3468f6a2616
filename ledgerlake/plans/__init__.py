"""Jobs: functions of (spark, folder of tables) that read the tables and compose operators,
plus the DuckDB statements of what they return."""
