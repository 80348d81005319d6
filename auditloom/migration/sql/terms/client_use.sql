-- The recent use by hosts that are known and not ignored.
SELECT *
FROM recent_use
WHERE host_name <> ''
    AND host_name NOT IN (SELECT value FROM folded_settings WHERE setting = 'ignorehost')
