-- Each folder rule of a visible share, once for every bit of the access mask that it names.
WITH
    named (known, mask) AS (
        VALUES
            ('ReadData', 1), ('ListDirectory', 1), ('WriteData', 2), ('CreateFiles', 2),
            ('AppendData', 4), ('CreateDirectories', 4), ('ReadExtendedAttributes', 8),
            ('WriteExtendedAttributes', 16), ('ExecuteFile', 32), ('Traverse', 32),
            ('DeleteSubdirectoriesAndFiles', 64), ('ReadAttributes', 128),
            ('WriteAttributes', 256), ('Write', 278), ('Delete', 65536),
            ('ReadPermissions', 131072), ('Read', 131209), ('ReadAndExecute', 131241),
            ('Modify', 197055), ('ChangePermissions', 262144), ('TakeOwnership', 524288),
            ('Synchronize', 1048576), ('FullControl', 2032127), ('GenericAll', 268435456),
            ('GenericExecute', 536870912), ('GenericWrite', 1073741824),
            ('GenericRead', 2147483648)
    ),
    words AS (
        SELECT *, unnest(string_split(replace(rights, ' ', ''), ',')) AS word
        FROM folded_entries
        SEMI JOIN shown_shares USING (host_name, share_name)
        WHERE acl_layer = 'file'
    ),
    masks AS (
        SELECT
            words.*,
            word <> '' AND coalesce(mask, try_cast(word AS BIGINT)) IS NULL AS is_unknown,
            coalesce(mask, try_cast(word AS BIGINT), 0) AS given,
            (given & 2032127)
                | if(given & (1::BIGINT << 28) <> 0, 2032127, 0)
                | if(given & (1::BIGINT << 29) <> 0, 1179808, 0)
                | if(given & (1::BIGINT << 30) <> 0, 1179926, 0)
                | if(given & (1::BIGINT << 31) <> 0, 1179785, 0) AS basic
        FROM words
        LEFT JOIN named ON lower(known) = lower(word)
    )
SELECT *, unnest(list_distinct([basic & (1 << n) FOR n IN range(21)])) AS flag FROM masks
