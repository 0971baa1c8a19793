SELECT ejecutivo, tienda, row_count FROM {rep_features}
