SELECT row_seq, raw_amount, unrounded::VARCHAR::DOUBLE AS amount FROM export
