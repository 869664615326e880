"""Jobs that prepare text, pages and embeddings for training language models.

Each module holds one operation: its DataFrame functions, which take and
return frames, and one job function of ``(spark, folder)`` that applies it to
a whole input table.
"""
