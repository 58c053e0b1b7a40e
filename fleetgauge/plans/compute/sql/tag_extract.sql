SELECT entity AS cluster_name, FZ1, FZ2, Linux, Windows FROM tag_matrix
