-- The enabled local users and the enabled, non-system database logins.
SELECT host_name, principal_kind, principal_name FROM enabled_principals
