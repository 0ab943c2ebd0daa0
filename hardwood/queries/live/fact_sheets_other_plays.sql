SELECT seq, action_type, ai_input FROM {{fact_sheets}}
WHERE action_type NOT IN ('2pt', '3pt', 'shot', 'freethrow')
