SELECT seq, action_type, header FROM {{fact_sheets}}
