"""Writers for catalog tables, materialized rollups, text exports and SQL databases."""
