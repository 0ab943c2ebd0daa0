WITH parts AS (
    SELECT *, lower({{printed actionType;}}) AS action_type,
           upper({{printed shotResult;}}) AS result,
           coalesce(lower(nullif(action ->> 'subType', '')), 'acción') AS sub,
           {{printed playerName; Jugador}} AS player,
           if((action -> 'scoreHome')::VARCHAR NOT IN ('null', '""', '0', '0.0'),
              action ->> 'scoreHome', {{printed homeScore; 0}}) AS home,
           if((action -> 'scoreAway')::VARCHAR NOT IN ('null', '""', '0', '0.0'),
              action ->> 'scoreAway', {{printed awayScore; 0}}) AS away,
           '- PUNTOS TOTALES JUGADOR: ' || {{printed pointsTotal; N/A}} AS total_line
    FROM {{live_objects}}
),
lines AS (
    SELECT *, concat_ws(chr(10),
               'FICHA TÉCNICA DE ACCIÓN:',
               '- TIPO: ' || upper(action_type) || ' (' || sub || ')',
               '- PROTAGONISTA: ' || player || ' (' || {{printed teamTricode; N/A}} || ')',
               '- CONTEXTO: Cuarto ' || {{printed period; 1}} || ' | Reloj: '
                   || {{printed clock; 00:00}} || ' | Marcador: ' || home || '-' || away) AS header,
           CASE
               WHEN action_type = 'freethrow' THEN [
                   '- INTENTO: ' || sub, '- RESULTADO: ' || result,
                   if(result = 'MADE', total_line, NULL)]
               WHEN action_type IN ('2pt', '3pt', 'shot') AND result = 'MADE' THEN [
                   '- RESULTADO: MADE',
                   '- PUNTOS EN LA ACCIÓN: ' || if(action_type = '3pt', '+3', '+2'),
                   total_line,
                   if((action -> 'shotDistance')::VARCHAR NOT IN ('null', '""', '0', '0.0'),
                      '- DISTANCIA: ' || (action ->> 'shotDistance') || ' pies', NULL),
                   '- ASISTENCIA DE: ' || nullif(action ->> 'assistPlayerNameInitial', '')
                       || ' (Total: ' || {{printed assistTotal; 0}} || ')']
               WHEN action_type IN ('2pt', '3pt', 'shot') THEN ['- RESULTADO: ' || result]
               WHEN action_type = 'rebound' THEN [
                   '- CLASE: ' || upper(sub),
                   '- TOTAL REBOTES JUGADOR: ' || {{printed reboundTotal; N/A}}]
               WHEN action_type = 'jumpball' THEN [
                   '- GANADOR: ' || {{printed jumpBallWonPlayerName; N/A}},
                   '- PERDEDOR: ' || {{printed jumpBallLostPlayerName; N/A}},
                   '- RECUPERADO POR: ' || {{printed jumpBallRecoveredName; N/A}}]
               WHEN action_type = 'block' THEN [
                   '- DEFENSOR: ' || {{printed blockPlayerName; None}}, '- SOBRE: ' || player]
               WHEN action_type = 'steal' THEN [
                   '- DEFENSOR: ' || {{printed stealPlayerName; None}}, '- SOBRE: ' || player]
               WHEN action_type = 'foul' THEN [
                   '- INFRACTOR: ' || player,
                   '- RECIBE FALTA: ' || {{printed foulDrawnPlayerName; N/A}},
                   '- FALTAS TOTALES: ' || {{printed foulPersonalTotal; N/A}}]
               WHEN action_type = 'turnover' THEN [
                   '- CAUSA: ' || upper(sub),
                   '- PÉRDIDAS TOTALES JUGADOR: ' || {{printed turnoverTotal; N/A}}]
           END AS details
    FROM parts
)
SELECT seq, arrived_at, game_id, action, action_type, header,
       array_to_string(list_prepend(header, details), chr(10)) AS ai_input
FROM lines
