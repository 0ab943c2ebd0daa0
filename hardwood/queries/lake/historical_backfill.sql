WITH worklist AS {{catalog_of season IN ('2024-25', '2025-26')}},
silver AS MATERIALIZED (
    SELECT actions.* REPLACE (worklist.season AS season)
    FROM {{pbp_silver}} actions JOIN worklist USING (game_id)
)
SELECT * FROM {{box_scores_of silver; action_pos}}
