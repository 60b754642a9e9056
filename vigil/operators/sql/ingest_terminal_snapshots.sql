SELECT * FROM snaps
