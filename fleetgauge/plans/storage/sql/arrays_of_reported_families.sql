SELECT * FROM storage_dimension WHERE family <> 'SVC'
