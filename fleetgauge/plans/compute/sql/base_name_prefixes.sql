SELECT DISTINCT Cluster, left(Cluster, 2) AS prefix FROM cleaned_feed WHERE Cluster IS NOT NULL
