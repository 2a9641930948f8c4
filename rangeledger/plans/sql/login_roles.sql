-- The roles that each upper-cased login holds.
SELECT upper(login) AS holder, list(DISTINCT name) AS roles
FROM (SELECT login, unnest(roles) AS r FROM staff)
JOIN (VALUES ('SALES'), ('SECURITY'), ('FINANCE'), ('IT'), ('RESTRICTED_MODE')) AS known(name)
  ON upper(r.role) IN (name, 'ADMIN')
WHERE r.is_active > 0 AND login <> ''
GROUP BY ALL
