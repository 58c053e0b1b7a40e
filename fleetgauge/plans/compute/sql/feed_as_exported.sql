SELECT * FROM capacity_feed
