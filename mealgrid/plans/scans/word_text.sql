SELECT file_id, word_seq, text FROM {{flatten_words}}
