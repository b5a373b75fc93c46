SELECT * FROM name_share
