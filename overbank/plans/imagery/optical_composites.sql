SELECT * EXCLUDE mode FROM optical_layer_pixels WHERE mode = 'composite'
