-- uses: minted_members
SELECT dimension, member_id, record_no FROM minted_members WHERE dimension <> 'd_tempo'
