-- Who used each database in the past year.
SELECT * FROM reported_paths ORDER BY database_name, host_name, login_name, application_name
