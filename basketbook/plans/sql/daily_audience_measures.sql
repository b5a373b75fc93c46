SELECT * FROM audience_day
