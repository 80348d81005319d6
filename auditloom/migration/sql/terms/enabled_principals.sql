-- The local users and database logins that a move takes along.
SELECT DISTINCT host_name, principal_kind, principal_name
FROM folded_principals
WHERE is_enabled AND (
    principal_kind = 'local_user'
    OR (
        principal_kind = 'db_login'
        AND is_system IS NOT TRUE
        AND NOT starts_with(principal_name, 'nt ')
    )
)
