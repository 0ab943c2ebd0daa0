SELECT * EXCLUDE (since, until), until - since AS actions FROM {{stint_spans}}
