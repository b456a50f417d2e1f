SELECT * FROM @codes_four_fields@
