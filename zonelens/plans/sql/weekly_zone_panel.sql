SELECT * FROM {{panel}}
