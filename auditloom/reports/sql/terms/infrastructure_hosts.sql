-- The monitor and the audited server.
SELECT setting, value FROM folded_settings WHERE setting IN ('monitoringserver', 'sqlinstancename')
