FROM {{load_box_scores}}
