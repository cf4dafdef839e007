"""Jobs over whole tables: each reads its inputs below a base folder and returns a DataFrame."""
