SELECT snapshot_path, member_id, t.tag AS tags, fr.friend AS friend
FROM member_snapshots,
     unnest(CASE WHEN tags IS NULL OR len(tags) = 0 THEN [NULL::VARCHAR] ELSE tags END) AS t(tag),
     unnest(CASE WHEN friends IS NULL OR len(friends) = 0 THEN [NULL::STRUCT(id BIGINT, name VARCHAR)] ELSE friends END) AS fr(friend)
