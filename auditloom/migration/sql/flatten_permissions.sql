-- Each entry of each visible share.
SELECT * EXCLUDE (share_description) FROM share_entries WHERE ordinal IS NOT NULL
