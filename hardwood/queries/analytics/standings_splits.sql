WITH written AS (
    UNPIVOT {{teams_backfill}}
    ON record, home, road, l10, ot, conferencerecord, divisionrecord,
       jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, "dec"
    INTO NAME split VALUE text
)
SELECT DISTINCT season, teamid, split,
       split_part({{stripped text}}, '-', 1)::BIGINT AS wins,
       split_part({{stripped text}}, '-', 2)::BIGINT AS losses,
       {{ratio wins; wins + losses}} AS win_pct
FROM (SELECT season, teamid, split, text FROM written)
WHERE regexp_full_match({{stripped text}}, '[0-9]{1,4}-[0-9]{1,4}')
