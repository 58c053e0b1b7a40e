SELECT * FROM tag_assignment WHERE entitytype = 'ClusterComputeResource'
