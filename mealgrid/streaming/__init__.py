"""Incremental jobs with the same calling convention as the batch jobs.

Each call processes the files that have arrived since the last call with the same ``output_dir``, then
returns the stored result. Progress is checkpointed in that directory and every sink is idempotent, so
an interruption causes no data loss or duplicates.

Forms and OCR results can arrive days late and must still be processed, so no watermark could safely evict
their state. The jobs therefore keep state in tables instead of the state store: a batch writes only its own
rows, unaffected weeks cost nothing, and large volumes of retries are reduced before the shuffle.
"""
