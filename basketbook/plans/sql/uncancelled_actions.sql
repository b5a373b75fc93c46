SELECT * FROM uncancelled
