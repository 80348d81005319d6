-- The settings with name and value folded, and each value read as a wildcard pattern.
SELECT DISTINCT
    param_name,
    param_value,
    lower(rtrim(param_name, ' ')) AS setting,
    lower(rtrim(param_value, ' ')) AS value,
    concat('(?s)', array_to_string(list_transform(
        regexp_extract_all(value, '(?s)\[[^\]]*\]|.'),
        lambda token: CASE
            WHEN token = '%' THEN '.*'
            WHEN token = '_' THEN '.'
            WHEN token IN ('[', '[]', '[^]') THEN '[^\s\S]'
            WHEN starts_with(token, '[') THEN replace(token, '\', '\\')
            ELSE regexp_escape(token)
        END
    ), '')) AS regex
FROM audit_settings
