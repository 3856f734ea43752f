SELECT row_seq, raw_amount, amount_text AS amount FROM export
