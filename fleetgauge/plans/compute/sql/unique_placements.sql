SELECT * FROM vm_placements QUALIFY count(*) OVER (PARTITION BY vmuuid) = 1
