-- The triage of the statements of one query hash.
SELECT *
FROM triaged_statements
WHERE query_hash = '0x5A17C3D94B6E8F02'
ORDER BY toxicity_score DESC NULLS LAST
