-- Each visible share with each of its entries as written, or with nulls if it has none.
SELECT DISTINCT
    shares.*, ordinal, acl_layer, account_name, rights, access_type,
    CASE WHEN acl_layer = 'file' THEN inheritance END AS inheritance,
    CASE WHEN acl_layer = 'file' THEN propagation END AS propagation
FROM (SELECT DISTINCT * FROM file_shares) AS shares
LEFT JOIN acl_entries AS entries
    ON lower(rtrim(entries.host_name, ' ')) = lower(rtrim(shares.host_name, ' '))
    AND lower(rtrim(entries.share_name, ' ')) = lower(rtrim(shares.share_name, ' '))
    AND acl_layer IN ('share', 'file')
WHERE NOT ends_with(rtrim(shares.share_name, ' '), '$')
