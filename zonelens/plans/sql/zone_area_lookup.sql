SELECT * FROM {{area_lookup}}
