-- uses: keyed_members
SELECT dimension, member_id, min(member_id) OVER alike AS chosen_id, count(*) OVER alike AS members, facts
FROM keyed_members
WHERE facts > 0 AND natural_key IS NOT NULL
WINDOW alike AS (PARTITION BY dimension, natural_key)
QUALIFY members > 1
