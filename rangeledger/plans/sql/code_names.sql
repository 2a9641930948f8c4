-- The code lists with empty text as null.
SELECT * REPLACE (nullif(name, '') AS name, nullif(tag, '') AS tag) FROM code_lists
