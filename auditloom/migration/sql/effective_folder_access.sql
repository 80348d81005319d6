-- Each account's rights on each visible share's folder, decided bit by bit.
SELECT
    host_name,
    share_name,
    account_name,
    if(bool_or(denies_unknown), 0, sum(if(is_denied, 0, flag)))::BIGINT AS rights_mask,
    CASE
        WHEN rights_mask = 2032127 THEN 'FullControl'
        WHEN rights_mask & 197055 = 197055 THEN 'Modify'
        WHEN rights_mask & 131241 = 131241 THEN 'ReadAndExecute'
        WHEN rights_mask & 131209 = 131209 THEN 'Read'
        WHEN rights_mask & 278 = 278 THEN 'Write'
        WHEN rights_mask > 0 THEN 'Special'
        ELSE 'None'
    END AS access_level,
    bool_or(names_unknown) AS has_unknown_rights
FROM (
    SELECT
        host_name,
        share_name,
        coalesce(member_name, rules.account_name) AS account_name,
        flag,
        bool_or(access_type = 'Deny') AS is_denied,
        bool_or(is_unknown) AS names_unknown,
        bool_or(is_unknown AND access_type = 'Deny') AS denies_unknown
    FROM folder_rule_bits AS rules
    LEFT JOIN reachable_members ON group_name = rules.account_name
    WHERE coalesce(propagation, '') NOT LIKE '%InheritOnly%'
    GROUP BY ALL
)
WHERE account_name NOT IN (SELECT name FROM qualified_groups)
GROUP BY host_name, share_name, account_name
