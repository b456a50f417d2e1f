SELECT * FROM @codes@
