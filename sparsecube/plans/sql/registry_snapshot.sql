-- The registry as saved and loaded back: records of the current layout version 3.
SELECT code, registry_version, name, family, status, last_updated, validation
FROM registry_prev WHERE registry_version = 3
