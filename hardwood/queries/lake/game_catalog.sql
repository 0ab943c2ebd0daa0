SELECT * FROM {{catalog_of true}}
