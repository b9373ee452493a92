SELECT * FROM {{zoned_incidents}}
