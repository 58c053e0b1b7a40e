SELECT *, '01.31.2024' AS date_update FROM cluster_storage
