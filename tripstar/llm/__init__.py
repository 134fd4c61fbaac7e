"""Jobs that prepare text corpora for language-model training.

Every module works on a table of documents (``doc_id, text, lang, source, n_chars``)
or web pages and offers a general operator plus a thin job ``(spark, data_dir)``.
"""
