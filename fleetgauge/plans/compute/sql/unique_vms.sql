SELECT vmuuid, fullname FROM unique_placements
