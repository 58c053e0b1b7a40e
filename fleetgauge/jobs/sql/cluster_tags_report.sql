SELECT * FROM tags_by_base_name
