-- Each running request with its program.
SELECT
    session_id,
    '0x' || hex(plan_handle) AS plan_handle,
    program_name,
    EXISTS (
        SELECT 1
        FROM folded_settings
        WHERE setting = 'ignoreprogram' AND value = lower(rtrim(program_name, ' '))
    ) AS is_monitoring
FROM exec_requests
LEFT JOIN exec_sessions USING (session_id)
