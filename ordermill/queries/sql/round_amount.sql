SELECT row_seq, raw_amount, amount::DOUBLE AS amount FROM export
