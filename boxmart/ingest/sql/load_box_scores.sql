WITH incoming_lines AS {{parse_box_scores}}
FROM {{upserted_lines}}
