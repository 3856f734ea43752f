SELECT row_seq, raw_status, status FROM export
