SELECT DISTINCT ours.cluster_name, theirs.cluster_name AS neighbour
FROM array_links ours
JOIN array_links theirs USING (array_alias)
